"""Jobs that process the check result history and the incidents derived from it."""
