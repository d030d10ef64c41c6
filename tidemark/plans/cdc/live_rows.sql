FROM mirror_rows WHERE _peerdb_is_deleted IS DISTINCT FROM 1
