import math
import random
import re
from collections import Counter, defaultdict

import pytest

from lexitally.llm.line_dedup import (
    TemplateTree,
    drop_template_lines,
    without_template_lines,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_plan


def get_token_keys(line: str, tree: TemplateTree) -> list[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = ["<*>" if re.search("[0-9@/]", token) else token for token in tokens]
    tokens = (
        masked if any(char.isalpha() for token in masked for char in token) else tokens
    )
    return [
        (len(tokens), *tokens[: tree.leading_tokens], *indexed_token)
        for indexed_token in enumerate(tokens)
    ]


def brute_force_line_dedup(texts: list[str], tree: TemplateTree) -> list[tuple]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    support = Counter(key for _, line in lines for key in get_token_keys(line, tree))
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        if keys := get_token_keys(line, tree):
            min_support = sorted(map(support.get, keys))[
                -math.ceil(round(len(keys) * tree.similarity, 9))
            ]
            templates[line] = frozenset(
                key for key in keys if support[key] >= min_support
            )
            doc_ids_by_template[templates[line]].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_template[templates.get(line)]
        return len(doc_ids) < tree.min_documents or (
            tree.keep_first and doc_id == min(doc_ids)
        )

    return [
        (i, "\n".join(line for line in text.split("\n") if should_keep(i, line)))
        for i, text in enumerate(texts)
    ]


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(0)
    bodies = [
        f"{generate_prose(rng, 30)}\n\n{i} {i * 7}\nPosted by {generate_prose(rng, 6)}"
        for i in range(8)
    ]
    headers = [
        f"Posted by  {name} on 2025-03-0{i} in the forum\r"
        for i, name in enumerate("ABCDEFGH")
    ]
    cleaned_df = drop_template_lines(
        make_docs_df(
            spark, [f"{header}\n{body}" for header, body in zip(headers, bodies)]
        )
    )
    first, *rest = sorted(cleaned_df.collect())
    assert (first.clean_text, first.dropped) == (first.text, [])
    assert [row.clean_text for row in rest] == bodies[1:]
    assert all(
        (row.n_lines, row.dropped) == (5, [(0, "Posted by <*> on <*> in the forum")])
        for row in rest
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(cleaned_df))


def test_similarity_is_token_level_for_any_line_length(spark):
    rng = random.Random(1)

    def fill_template(words: list[str], n_variable: int, value: str) -> str:
        positions = set(range(len(words) - 1, 1, -3)[:n_variable])
        return " ".join(
            value if position in positions else word
            for position, word in enumerate(words)
        )

    # Up to 30% of tokens may differ. The last line exceeds that by one token, so it is kept.
    sizes = [(17, 5), (40, 12), (208, 5), (5000, 1500), (200, 61)]
    patterns = [
        (generate_prose(rng, n_words).split(), n_variable)
        for n_words, n_variable in sizes
    ]
    texts = [
        "\n".join(fill_template(*pattern, name) for pattern in patterns)
        for name in "UVWXYZ"
    ]
    first, *rest = sorted(drop_template_lines(make_docs_df(spark, texts)).collect())
    assert [len(row.dropped) for row in (first, *rest)] == [0, 4, 4, 4, 4, 4]
    templates = [
        (line_no, fill_template(*pattern, "<*>"))
        for line_no, pattern in enumerate(patterns[:-1])
    ]
    assert all(
        (row.clean_text, row.dropped) == (row.text.split("\n")[-1], templates)
        for row in rest
    )


@pytest.mark.parametrize(
    "tree", [TemplateTree(), TemplateTree(3, 1, similarity=0.6, keep_first=False)]
)
def test_dropped_lines_match_brute_force(spark, configure, tree):
    configure(
        "spark.sql.autoBroadcastJoinThreshold", "10m" if tree.keep_first else "-1"
    )
    rng = random.Random(3)
    patterns = [
        generate_prose(rng, n_words).split() for n_words in (1, 4, 6, 10, 40)
    ] + [["Hot", "line", "of", "all"]] * 3

    def generate_line() -> str:
        pattern = rng.choice(patterns)
        mutated = [
            (
                word
                if rng.random() < 0.9
                else rng.choice(["x", "7", generate_prose(rng, 1)])
            )
            for word in pattern
        ]
        return rng.choice(
            [
                " ".join(mutated),
                " ".join(mutated),
                generate_prose(rng, rng.randrange(6)),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    expected = brute_force_line_dedup(texts, tree)
    assert_rows_equal(
        drop_template_lines(make_docs_df(spark, texts), tree).select(
            "doc_id", "clean_text"
        ),
        expected,
    )
    assert (
        sum(text != clean_text for text, (_, clean_text) in zip(texts, expected)) > 45
    )


def test_handles_edge_case_rows(spark):
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, "footer\nmine\nmine\nmine"),
        *[(2, "one document")] * 3,
    ]
    with_footer = [
        (3, "footer\na"),
        (3, "b\nfooter"),
        (None, "footer\nc"),
        (None, "footer\nc"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*unchanged, *with_footer, (4, "footer\n")]),
        "clean_text",
    )
    cleaned_rows = without_template_lines(
        docs_df, TemplateTree(min_documents=2)
    ).collect()
    assert_rows_equal(
        [row[:2] for row in cleaned_rows],
        [*unchanged, (3, "a"), (3, "b"), (None, "c"), (None, "c")],
    )
    assert all(
        list(row[2:]) == [*CONFLICTING_COLUMN_NAMES, "clean_text"]
        for row in cleaned_rows
    )


def test_empty_table(spark):
    assert (
        drop_template_lines(with_conflicting_columns(make_docs_df(spark, []))).collect()
        == []
    )
