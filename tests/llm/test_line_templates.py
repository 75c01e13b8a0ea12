"""Lines that repeat across documents, with and without variable fields."""

from __future__ import annotations

import random

from barlake.llm import line_templates
from tests.llm.rows import CLASHES, documents, made_text, odd_texts, with_clashes

PASSAGE = made_text(70, 60)


def texts_after(spark, rows) -> dict:
    return {r.doc_id: r.text for r in line_templates.drop_repeated_lines(documents(spark, rows)).collect()}


def test_the_first_document_keeps_a_repeated_passage(spark):
    own = {k: made_text(70 + k, 30) for k in (1, 2, 3)}
    rows = [(k, f"{own[k]}\n{PASSAGE}\n{own[k][::-1]}") for k in (3, 1, 2)]
    assert texts_after(spark, rows) == {1: rows[1][1], 2: f"{own[2]}\n{own[2][::-1]}", 3: f"{own[3]}\n{own[3][::-1]}"}


def test_variable_fields_are_generalised(spark):
    rows = [(k, f"Posted on {k} May 20{10 + k} by user{k} in section {k % 3} of the board\n{made_text(90 + k, 20)}") for k in range(6)]
    left = texts_after(spark, rows)
    assert left[0] == rows[0][1]
    assert all(left[k] == made_text(90 + k, 20) for k in range(1, 6))


def test_lines_that_only_begin_alike_stay(spark):
    rows = [(1, "I would like to thank you."), (2, "I would like some more tea."), (3, "I would like some more tea.")]
    long = [(4, "We met on the old bridge and talked about the rain"), (5, "We met on the old bridge before anyone else was awake")]
    left = texts_after(spark, rows + long)
    assert left == dict(rows + long) | {3: ""}


def test_rows_of_numbers_repeat_only_if_the_numbers_do(spark):
    rows = [(1, "1 2 3 4 5 6 7"), (2, "8 9 10 11 12 13 14"), (3, "8 9 10 11 12 13 14"), (4, "May 1 2 3 4 5 6"), (5, "May 1 2 3 4 5 7")]
    assert texts_after(spark, rows) == dict(rows) | {3: ""}


def test_one_differing_field_of_words_makes_no_new_template(spark):
    line = "This page was last changed by {} and may be shared freely"
    assert texts_after(spark, [(1, line.format("Anna")), (2, line.format("Bert"))]) == {1: line.format("Anna"), 2: ""}


def test_a_passage_is_found_in_the_middle_of_lines(spark):
    first, second = f"{made_text(61, 20)}. Oh! {made_text(62, 9)}?", f'"{made_text(63, 12)}." {made_text(64, 8)}.'
    own = [made_text(k, 11) + "." for k in range(50, 56)]
    rows = [(1, f"{own[0]} {first} {second} {own[1]}"), (2, f"{own[2]} {first}\n{second} {own[3]}"), (3, f"{own[4]}  {first} {second} So it is.\n{own[5]}")]
    assert texts_after(spark, rows) == {1: rows[0][1], 2: f"{own[2]}\n{own[3]}", 3: f"{own[4]}  So it is.\n{own[5]}"}


def test_a_short_end_goes_with_the_sentence_before_it(spark):
    rows = [(k, f"{made_text(65, 10)}. The end.\n{made_text(k, 9)}") for k in (1, 2)]
    assert texts_after(spark, rows) == {1: rows[0][1], 2: made_text(2, 9)}


def test_short_lines_and_lines_repeated_within_one_document_stay(spark):
    rows = [(1, f"{PASSAGE}\n{PASSAGE}\nThe end of it"), (2, f"{made_text(99, 12)}\nThe end of it")]
    assert texts_after(spark, rows) == dict(rows)


def test_odd_texts_and_clashing_columns(spark):
    rows = [*odd_texts(), (None, PASSAGE), (50, PASSAGE), (51, PASSAGE)]
    docs = with_clashes(documents(spark, rows))
    left = line_templates.keep_first_lines(docs)
    assert left.columns == docs.columns
    found = left.collect()
    assert all(r[name] == k for r in found for k, name in enumerate(CLASHES))
    ids = [r.doc_id for r in found]
    assert ids.count(8) == 2 and 9 not in ids  # a copy of which nothing is left goes, a repeated row stays
    assert {0, 1, 2, 3, 4, 5, 6, 7, 10, 12, 13, 14, 50} <= set(ids) and 51 not in ids


def test_empty_table(spark):
    assert line_templates.keep_first_lines(documents(spark, [])).collect() == []


def test_of_a_chain_of_similar_lines_no_text_is_lost(spark):
    """The second line differs from both others in one part, but these differ from each other in two."""
    words = made_text(80, 13).split()
    two = [*words]
    two[4] = two[12] = "changed"
    rows = [(1, " ".join(words)), (2, " ".join(two[:12] + words[12:])), (3, " ".join(two)), (4, " ".join(two))]
    assert texts_after(spark, rows) == {1: rows[0][1], 2: "", 3: rows[2][1], 4: ""}


def plain_drops(rows: list[tuple[int, str]]) -> dict[int, set[int]]:
    """Which lines to drop, by comparing every two lines without digits or sentence marks."""
    lines = sorted({(tuple(line.split()), i) for i, text in rows for line in text.split("\n") if len(line.split()) >= 6})
    home: dict[tuple, int] = {}
    for tokens, i in lines:
        home[tokens] = min(i, home.get(tokens, i))

    def templates(tokens: tuple) -> list[tuple]:
        n = len(tokens)
        if n < 8:
            return [(n, tokens)]
        edges = [3 + (n - 3) * k // 5 for k in range(6)]
        return [(n, k, tokens[: edges[k]], tokens[edges[k + 1] :]) for k in range(5)]

    following: dict[tuple, list] = {}
    for tokens in home:
        for template in templates(tokens):
            following.setdefault(template, []).append(tokens)
    first = {t: min(home[x] for x in own) for t, own in following.items()}
    stays = {x for x in home if all(home[x] == first[t] for t in templates(x))}
    covered = {x for x in home if any(home[y] < home[x] and y in stays for t in templates(x) for y in following[t])}
    return {i: {k for k, line in enumerate(text.split("\n")) if (x := tuple(line.split())) in home and (i > home[x] or x in covered)} for i, text in rows}


def test_all_pairs_of_lines(spark):
    """Each document has at most one line of a family, so that a template's first line is the only one of its document."""
    rng = random.Random(5)
    families = [made_text(300 + k, 6 + k).split() for k in range(12)]

    def variant(words: list[str]) -> str:
        words = [*words]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words[rng.randrange(3, len(words))] = rng.choice(["red", "green", "blue"])
        return " ".join(words)

    rows = [(i, "\n".join(variant(f) for f in rng.sample(families, 5))) for i in range(150)]
    found = line_templates.drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: set(r.dropped_lines) for r in found} == plain_drops(rows)
