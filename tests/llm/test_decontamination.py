"""Tests for benchmark decontamination. All questions are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    sorted_tuples,
    generate_prose,
)
from tidemark.llm import decontamination
from tidemark.llm.decontamination import (
    classify_questions,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

TEMPLATE = (
    "{a} carries {x} {u} of apples to the market and meets {b} there. {c} hands {y} {u} of them to {d}, and then "
    "{e} walks home with the rest. How many {u} of apples does {f} still have?"
)


def make_question(a="Alice", b="Bob", x="12", y="5", u="kg", **overrides) -> str:
    return TEMPLATE.format(
        **{"a": a, "b": b, "c": a, "d": b, "e": a, "f": a, "x": x, "y": y, "u": u}
        | overrides
    )


def make_benchmark_df(spark, rows):
    return frame(spark, rows, item_id="int64", text="string")


def collect_leaks(spark, texts: list[str], items: list[str]) -> list[tuple]:
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    return sorted(
        leaks.select("doc_id", "item_id", "coverage", "reparameterised").collect()
    )


def embed_in_prose(passages: list[str]) -> list[str]:
    return [
        f"{generate_prose(n, 20)} {passage} {generate_prose(100 + n, 20)}"
        for n, passage in enumerate(passages)
    ]


def test_detects_copies_and_reparameterised_questions_but_not_inconsistent_substitutions(
    spark,
):
    passages = [
        make_question(),
        make_question().upper(),
        make_question().lower().replace(" ", "\n"),
        make_question("Priya", "Zoë", "1,200.5", "seven", "pounds"),
        make_question("Priya", "Zoë", c="Omar", d="Lena", e="Karl", f="Ines"),
        "Alice carries 12 kg of apples to the market.",
        " ".join(map(str, range(100))),
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_prose(n, 40)} {text} {generate_prose(-n, 30)}")
            for n, text in enumerate(passages)
        ],
    )
    benchmark_df = make_benchmark_df(
        spark, [(7, make_question()), (8, " ".join(map(str, range(200, 230))))]
    )
    leaks = find_leaks(docs, benchmark_df).select(
        "doc_id", "item_id", "coverage", "reparameterised"
    )
    assert sorted(leaks.collect()) == [
        (0, 7, 1, False),
        (1, 7, 1, False),
        (2, 7, 1, False),
        (3, 7, 1, True),
    ]


def test_accented_name_fills_one_slot(spark):
    leaks = find_leaks(
        documents(spark, [(1, make_question("Jürgen", "Inês"))]),
        make_benchmark_df(spark, [(7, make_question())]),
    )
    assert leaks.select("doc_id", "coverage", "reparameterised").collect() == [
        (1, 1, True)
    ]


def test_mostly_numeric_questions_match_other_values_only_with_shared_wording(spark):
    items = [
        "What is the median of 3, 7, 8, 12, 15, 21 and 30?",
        "What is 12 + 7 - 3 * 4 / 2 + 9?",
        "Convert 5 km 300 m to feet.",
        "2, 3, 5, 7, 11, 13, 17, 19, 23, 29",
    ]
    variants = [
        "What is 1 + 2 - 5 * 6 / 8 + 4?",
        "Walk 2 mi 40 yd to miles.",
        "1, 4, 9, 16, 25, 36, 49, 64, 81, 100",
    ]
    actual = collect_leaks(
        spark, embed_in_prose([*items, *map(str.upper, items), *variants]), items
    )
    assert actual == [
        *((n, n % len(items), 1, False) for n in range(2 * len(items))),
        (8, 1, 1, True),
    ]


QUESTION_TEMPLATES = [
    "Sort these numbers from least to greatest: {numbers}.",
    "What is the median of {numbers} and {x}?",
    "Find the mean of {numbers}.",
    "Convert {x} {u} {y} {v} to {w}.",
    "Convert {x} {u} to {v}.",
    "Simplify {x} / {y} + {z} / {y}.",
    "Add {numbers}.",
    "{a} runs {x} {u} in {y} minutes. How long does {a} need for {z} {u}?",
    "{a} scored {numbers} and {b} scored {x}, {y}, {z}. Who did better?",
    "If {a} owes {b} {x} coins and pays back {y}, what does {a} still owe {b}?",
]


def fill_template(template: str, rng: random.Random) -> str:
    names = rng.sample(["Ann", "Li Wei", "Omar", "Zoë", "Mary Jane", "Karl"], 2)
    numbers = rng.sample([*map(str, range(100, 900)), "3.5", "seven", "twenty-one"], 15)
    units = rng.sample(["km", "m", "feet", "miles", "yards", "cm"], 3)
    values = dict(zip("abxyzuvw", [*names, *numbers[:3], *units]))
    return template.format(**values, numbers=", ".join(numbers[3 : rng.randint(6, 15)]))


def test_detects_generated_variants_without_false_positives(spark):
    negative_templates = [
        "Rooms {numbers} are closed.",
        "Pages {numbers}.",
        "Walk {x} {u} {y} {v} to {a}.",
        "{a} scored {numbers}.",
        "The median of {numbers} is unknown.",
        "Dated {x} / {y} / {z}.",
        "{a} runs {x} {u} in {y} minutes.",
    ]
    rng = random.Random(6)
    items = [fill_template(template, rng) for template in QUESTION_TEMPLATES]
    variants = [fill_template(QUESTION_TEMPLATES[n % 10], rng) for n in range(400)]
    actual = collect_leaks(
        spark,
        embed_in_prose(
            [
                *variants,
                *(fill_template(negative_templates[n % 7], rng) for n in range(400)),
            ]
        ),
        items,
    )
    assert actual == [(n, n % 10, 1, True) for n in range(400)]


def test_slot_matching_and_consistency_check_match_brute_force(spark):
    rng = random.Random(9)
    pools = {
        "name": ["Ann", "Bob", "Eve", "Max"],
        "number": ["3", "7", "12", "40"],
        "unit": ["kg", "km", "cm"],
    }
    slot_types = {
        value: slot_type for slot_type, pool in pools.items() for value in pool
    }

    def generate_words(seed: int, size: int) -> list[str]:
        return [
            f"{word}x"
            for word in generate_prose(seed, size).lower().replace(".", "").split()
        ]

    word_lists = (generate_words(n, 10 + 4 * n) for n in range(8))
    items = [
        [
            rng.choice([*slot_types]) if i % 3 == 1 else word
            for i, word in enumerate(words)
        ]
        for words in word_lists
    ]
    texts = []
    for n in range(150):
        substitutions = {
            old: new
            for pool in pools.values()
            for old, new in zip(pool, rng.sample(pool, len(pool)))
        }
        variant = [
            (
                rng.choice(pools[slot_types[word]])
                if word in slot_types and rng.random() < 0.3
                else substitutions.get(word, word)
            )
            for word in items[n % 8]
            if rng.random() > 0.03
        ]
        texts.append(
            [*generate_words(100 + n, 5), *variant, *generate_words(300 + n, 5)]
        )

    def find_matched_positions(text: list[str], item: list[str]) -> set[int]:
        masked_text = [slot_types.get(word, word) for word in text]
        masked_item = [slot_types.get(word, word) for word in item]
        matched = set()
        for shift in range(-len(item), len(text)):
            starts = [
                i
                for i in range(max(0, -shift), len(item) - 7)
                if masked_item[i:][:8] == masked_text[i + shift :][:8]
            ]
            positions = {i + offset for i in starts for offset in range(8)}
            slots = [
                (item[i], text[i + shift]) for i in positions if item[i] in slot_types
            ]
            name_slots = {slot for slot in slots if slot_types[slot[0]] == "name"}
            conflicts = (
                len(set(slots))
                - len(dict(slots))
                + len(name_slots)
                - len({replacement for _, replacement in name_slots})
            )
            matched |= positions if 5 * conflicts <= len(slots) else set()
        return matched

    match_counts = [
        (doc_id, item_id, len(find_matched_positions(text, item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, count)
        for doc_id, item_id, count in match_counts
        if count >= min(13, len(items[item_id]))
    ]
    doc_rows, item_rows = (
        [(n, " ".join(words)) for n, words in enumerate(token_lists)]
        for token_lists in (texts, items)
    )
    leaks = find_leaks(documents(spark, doc_rows), make_benchmark_df(spark, item_rows))
    assert (
        sorted(leaks.select("doc_id", "item_id", "matched_tokens").collect())
        == expected
    )
    assert 40 < len(expected) < 130


def test_ignores_boilerplate_instruction_shared_by_many_questions(spark):
    instruction = "read the following question with care and then give only the letter of the single best answer"
    items = [
        f"{instruction} {generate_prose(3000 + n, 30).lower()}" for n in range(300)
    ]
    texts = [
        f"{generate_prose(1000 + n, 20)} {instruction} {generate_prose(2000 + n, 20)}"
        for n in range(300)
    ]
    assert collect_leaks(spark, [*texts, *embed_in_prose([items[7]])], items) == [
        (300, 7, 1, False)
    ]


def test_multiword_name_or_number_fills_one_slot(spark):
    format_question = (
        "{} has {} apples and gives 5 to {}. How many apples does {} have now?".format
    )
    items = [
        format_question("Tom", "12", "Ann", "Tom"),
        "Ana Maria Silva sold between twenty-five and 90 pears to Li Wei.",
        "Name the year in which the Royal North Sea Whale Watch Club met in Hull and elected its first chair.",
    ]
    passages = [
        format_question("Mary Jane", "25", "Li Wei", "Mary Jane"),
        format_question("Tom", "twenty-five", "Ann", "Tom"),
        "If "
        + format_question(
            "Dr. Jean-Luc Roy", "one hundred and five", "Ann", "Dr. Jean-Luc Roy"
        ),
        f"Homework\n{items[0]}",
        "Bob sold between one hundred and two hundred pears to Eve.",
        format_question("Mary Jane", "25", "Mary Jane", "Mary Lou"),
        "That is the town in which the Smiths met in May.",
    ]
    expected = [
        (0, 0, 1, True),
        (1, 0, 1, True),
        (2, 0, 1, True),
        (3, 0, 1, False),
        (4, 1, 1, True),
    ]
    assert collect_leaks(spark, embed_in_prose(passages), items) == expected


def test_name_with_particles_fills_one_slot(spark):
    format_question = "{} sold 12 pears to {}. How many did {} keep?".format
    passages = [
        format_question("Jan van der Meer", "Rosa de Luca", "Jan van der Meer"),
        format_question("Ann", "Al bin Omar", "Ann"),
        format_question("Jan van Dam", "Jan van Dam", "Jan de Wit"),
        format_question("Ann", "Rosa, de Luca", "Ann"),
    ]
    assert collect_leaks(
        spark, embed_in_prose(passages), [format_question("Tom", "Eve", "Tom")]
    ) == [(0, 0, 1, True), (1, 0, 1, True)]


def test_aligns_same_template_questions_as_one_class_and_reports_quoted_ids(
    spark, monkeypatch
):
    original_align = decontamination._aligned_tokens
    aligned_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_aligned_tokens",
        lambda *args: aligned_dfs.append(original_align(*args)) or aligned_dfs[-1],
    )
    names = "Ann", "Bob", "Eve", "Max", "Raj"
    items = [
        make_question(names[n % 5], names[(n + 1) % 5], str(100 + n // 10), str(n % 10))
        for n in range(500)
    ]
    variants = [make_question("Zoë", "Omar", str(1000 + n), str(n)) for n in range(300)]
    texts = [*variants, items[123], items[77].upper(), f"{items[499]} {items[8]}"]
    docs = documents(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    columns = (
        "doc_id",
        "item_id",
        "n_items",
        "coverage",
        "reparameterised",
        "quoted_ids",
    )
    leaks = find_leaks(docs, benchmark_df).select(*columns)
    expected_quoted_ids = [[]] * 300 + [[123], [77], [8, 499]]
    assert sorted(leaks.collect()) == [
        (n, 0, 500, 1, not ids, ids) for n, ids in enumerate(expected_quoted_ids)
    ]
    assert aligned_dfs[0].count() <= 2 * (len(texts) + 1)


def test_class_without_words_requires_exact_value_match(spark):
    items = [f"{a} * {b}" for a in range(2, 12) for b in range(20, 30) if (a + b) % 2]
    texts = [f"{a} * {b}" for a in range(2, 12) for b in range(20, 30)]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    expected = [
        (n, [items.index(text)]) for n, text in enumerate(texts) if text in items
    ]
    assert sorted(leaks.select("doc_id", "quoted_ids").collect()) == expected


def test_classifies_questions_by_wording_and_repeated_slot_pattern(spark):
    reworded = make_question().replace("apples", "pears")
    items = [
        make_question(),
        make_question("Li", "Max", "9", "2", "pounds"),
        make_question(y="12"),
        make_question(f="Bob"),
        reworded,
        None,
    ]
    classes = classify_questions(make_benchmark_df(spark, list(enumerate(items)) * 2))
    assert sorted(classes.select("item_id", "class_id").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_matches_arithmetic_operators_but_ignores_hyphens_and_formatting(spark):
    items = [
        "What is 37 * 48?",
        "Compute 9 - 4 - 2",
        "How tall is a well-fed 5-year-old horse?",
    ]
    passages = [
        "so what is 37 * 48 then",
        "WHAT IS 37×48?",
        "What is 12 * 99?",
        "- Compute 9 − 4 − 2 = 3",
        "How tall is a **well fed** - 5 year old horse?",
        "What is 37 + 48?",
        "Area is 3 * 4.",
        "Posted 2024-01-30",
    ]
    expected = [
        (0, 0, 1, False),
        (1, 0, 1, False),
        (2, 0, 1, True),
        (3, 1, 1, False),
        (4, 2, 1, False),
    ]
    assert collect_leaks(spark, embed_in_prose(passages), items) == expected


def test_very_short_questions_match_only_when_standalone_by_default(spark):
    items = ["Who wrote Hamlet?", "6 * 7", "Photosynthesis"]
    contaminated = [
        "Quiz\r\nwho wrote hamlet\r\nhints",
        "Q: Who wrote Hamlet? Guess.",
        'we ask "Who wrote Hamlet" again',
    ]
    contaminated += [
        "the quiz asks who wrote Hamlet? and so on",
        "6*7 = ?",
        "- 2 * 3\n- 6 * 7 =\n- 8 * 9",
        "PHOTOSYNTHESIS",
    ]
    clean = [
        "the man who wrote Hamlet died",
        "Eve wrote Emma.",
        "6 + 7",
        "Who wrote",
        "Hamlet",
        "On photosynthesis",
    ]
    actual = collect_leaks(spark, [*contaminated, "Who wrote Macbeth?", *clean], items)
    assert actual == [
        (doc_id, item_id, 1, doc_id == 7)
        for doc_id, item_id in enumerate([0, 0, 0, 0, 1, 1, 2, 0])
    ]

    docs = documents(spark, list(enumerate(clean)))
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    embedded_leaks = find_leaks(docs, benchmark_df, min_embedded_tokens=1)
    assert sorted(embedded_leaks.select("doc_id", "item_id").collect()) == [
        (0, 0),
        (5, 2),
    ]


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_matched_tokens_match_brute_force_for_any_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(4)

    def generate_tokens(seed: int, size: int) -> list[str]:
        return generate_prose(seed, size).lower().replace(".", "").split()

    items = [
        generate_tokens(n, size)
        for n, size in enumerate([4, 5, 7, 8, 12, 13, 30, 60, 60])
    ]
    texts = [
        generate_tokens(100 + n, 20) + item + generate_tokens(200 + n, 20)
        for n, item in enumerate(items)
    ]
    for n in range(40):
        spans = [
            (rng.choice(items[-3:]), rng.randrange(25), rng.randint(6, 15))
            for _ in range(2)
        ]
        texts.append(
            [
                word
                for item, start, size in spans
                for word in (*item[start : start + size], *generate_tokens(300 + n, 3))
            ]
        )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 8)
            ngrams = {
                tuple(text[i : i + ngram_size])
                for i in range(len(text) - ngram_size + 1)
            }
            starts = [
                i
                for i in range(len(item) - ngram_size + 1)
                if tuple(item[i : i + ngram_size]) in ngrams
            ]
            n_matched = len(
                {i + offset for i in starts for offset in range(ngram_size)}
            )
            expected += [(doc_id, item_id, n_matched)] * (
                len(item) >= 5 and n_matched >= min(13, len(item))
            )
    doc_rows, item_rows = (
        [(n, " ".join(words)) for n, words in enumerate(token_lists)]
        for token_lists in (texts, items)
    )
    leaks = find_leaks(documents(spark, doc_rows), make_benchmark_df(spark, item_rows))
    assert (
        sorted(leaks.select("doc_id", "item_id", "matched_tokens").collect())
        == expected
    )
    assert 15 < len(expected) < len(texts)


def test_boilerplate_yields_no_candidates_and_duplicate_excerpts_are_aligned_once(
    spark, monkeypatch
):
    original_align = decontamination._aligned_tokens
    aligned_excerpts = []

    def spy_aligned_tokens(excerpts, classes):
        aligned_excerpts.extend(excerpts.collect())
        return original_align(excerpts, classes)

    monkeypatch.setattr(decontamination, "_aligned_tokens", spy_aligned_tokens)
    boilerplate = "choose the best of the {} answers that are given below"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (0, make_question()),
            *(
                (n, f"{boilerplate.format(4)} {generate_prose(n, 20)}")
                for n in range(1, 100)
            ),
        ],
    )
    clean = [
        (n, f"{generate_prose(1000 + n, 20)} {boilerplate.format(n)}")
        for n in range(200)
    ]
    contaminated = [
        (n, f"{generate_prose(1000 + n, n)} {make_question()}") for n in range(200, 250)
    ]
    leaks = find_leaks(documents(spark, clean + contaminated), benchmark_df)
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (doc_id, 0) for doc_id, _ in contaminated
    ]
    assert len(aligned_excerpts) == 1


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    text_with_two_variants = f"{generate_prose(1, 40_000)} {make_question('Ann', 'Raj')} {make_question('Li', 'Max', '9', '2')}"
    clean = list(enumerate(EDGE_CASE_TEXTS))
    rows = [
        *clean,
        (20, text_with_two_variants),
        (None, make_question()),
        (21, make_question()),
        (21, make_question()),
    ]
    docs = documents(spark, rows, "leaks", "item_id")
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, make_question()),
            (1, make_question()),
            (None, make_question()),
            (2, None),
            (3, ""),
        ],
    )
    columns = "doc_id", "contaminated", "leaks.item_id", "leaks.n_items", "item_id"
    flagged_df = flag_contaminated(docs, benchmark_df).selectExpr(*columns)
    expected = [(doc_id, False, [], []) for doc_id, _ in clean] + [
        (doc_id, True, [1], [2]) for doc_id in (20, None, 21, 21)
    ]
    assert sorted_tuples(flagged_df.collect()) == sorted_tuples(
        (*row, "unrelated") for row in expected
    )
    assert sorted_tuples(
        drop_contaminated(docs, benchmark_df).collect()
    ) == sorted_tuples((*row, *["unrelated"] * 2) for row in clean)


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, [(1, make_question())]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, [(1, make_question())])
        ).collect()
        == []
    )
