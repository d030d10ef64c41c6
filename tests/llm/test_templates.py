"""Test parsing texts into templates. All texts are synthetic."""

import pyarrow as pa
import pytest

from tidemark.llm.batches import hash_strings
from tidemark.llm.templates import LITERAL, NAME, NUMBER, UNIT, Templates


@pytest.mark.parametrize(
    ("text", "tokens", "kinds"),
    [
        ('"Zoë," (STRASSE) straße!', "zoe strasse strasse", [NAME, LITERAL, LITERAL]),
        ("Müller Mu\u0308ller élève", "muller muller eleve", [NAME, NAME, LITERAL]),
        (
            "$1,200.50, 5km. seven%",
            "$ 1,200.50 5 km seven %",
            [UNIT, NUMBER, NUMBER, UNIT, NUMBER, UNIT],
        ),
        (
            "Ann's _snake_case_ \ufb01ne",
            "ann s snake case fine",
            [NAME, *[LITERAL] * 4],
        ),
        ("世界 «שלום» -- ...", "世 界 שלום", [LITERAL] * 3),
        ("only plain words", "only plain words", [LITERAL] * 3),
        ("?!", "", []),
        (None, "", []),
    ],
)
def test_normalizes_case_accents_and_punctuation_and_classifies_tokens(
    text, tokens, kinds
):
    templates = Templates.of(pa.array([text, "", text], pa.string()))
    assert (
        templates.values.tolist()
        == hash_strings(pa.array(tokens.split() * 2, pa.string())).tolist()
    )
    assert templates.kinds.tolist() == kinds * 2
    assert templates.bounds.tolist() == [0, len(kinds), len(kinds), 2 * len(kinds)]
