from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_template_lines,
)
from topicloom.llm.queries import texts_without_boilerplate
from topicloom.runtime.storage import ScratchWorkspace


def brute_force_filter_lines(
    texts: list[str | None], rules: TemplateRules
) -> list[str | None]:
    def parse_line(line: str) -> tuple[tuple, list[str]]:
        raw_tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in raw_tokens
        ]
        return (len(raw_tokens), *masked[: rules.depth]), (
            masked if set(masked) != {"<*>"} else raw_tokens
        )

    def get_template(line: str) -> tuple:
        leaf, tokens = parse_line(line)
        counts = [support[leaf, field] for field in enumerate(tokens)]
        frequent_mask = [2 * count > median(counts) for count in counts]
        is_similar = tokens and sum(frequent_mask) / len(tokens) >= rules.similarity
        return tuple(
            token if is_frequent or not is_similar else "<*>"
            for token, is_frequent in zip(tokens, frequent_mask)
        )

    lines = [(text, line) for text in texts if text for line in text.split("\n")]
    support = Counter(
        (leaf, field)
        for _, line in lines
        for leaf, tokens in [parse_line(line)]
        for field in enumerate(tokens)
    )
    texts_by_template = defaultdict(dict)
    for text, line in lines:
        texts_by_template[get_template(line)][text] = True

    def should_keep(text: str, line: str) -> bool:
        matching_texts = list(texts_by_template[get_template(line)])
        return (
            not get_template(line)
            or len(matching_texts) < rules.min_documents
            or (rules.keep_first and text == matching_texts[0])
        )

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(text, line))
        for text in texts
    ]


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(1)
    bodies = [random_text(rng, 12) for _ in range(8)]
    # Two templates and one prose line map to the same parse tree leaf (6 tokens, prefix "Posted by").
    texts = [
        f"Posted by {random_text(rng, 1)} on 2024-05-{i:02} today\n{body}\n\nPosted by staff in category {random_text(rng, 1)}"
        for i, body in enumerate(bodies)
    ]
    rows = collect_by_doc_id(
        find_template_lines(
            create_documents_df(spark, [*texts, "Posted by hand, letters take days"])
        )
    )
    for doc_id, body in enumerate(bodies):
        assert (rows[doc_id]["text"], rows[doc_id]["n_lines"]) == (body + "\n", 4)
        assert [tuple(line.values()) for line in rows[doc_id]["dropped"]] == [
            (0, "Posted by <*> on <*> today"),
            (3, "Posted by staff in category <*>"),
        ]
    assert rows[8]["dropped"] == []


def test_random_lines_match_brute_force_without_python_udfs(spark, monkeypatch):
    saved_dfs = []
    original_save = ScratchWorkspace.save
    monkeypatch.setattr(
        ScratchWorkspace,
        "save",
        lambda self, df: saved_dfs.append(df) or original_save(self, df),
    )
    rng = random.Random(2)
    rules = TemplateRules(depth=1, similarity=0.6, min_documents=3, keep_first=True)

    def random_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c", "7", "8", "x@y", "\t"],
                [9, 4, 1, 1, 1, 1, 1],
                k=rng.randrange(7),
            )
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(random_line() for _ in range(rng.randrange(5)))
            for _ in range(150)
        ),
    ]
    result_df = find_template_lines(create_documents_df(spark, texts), rules)
    rows = collect_by_doc_id(result_df)
    assert [
        rows[doc_id]["text"] for doc_id in range(len(texts))
    ] == brute_force_filter_lines(texts, rules)
    for df in [*saved_dfs, result_df]:
        assert not re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().optimizedPlan().toString()
        )


def test_lines_with_variable_fields_at_different_positions_share_a_template(spark):
    texts = [
        "at the 1 of ten 2 on it",
        "at the 3 of ten 4 on it",
        "at the 5 of ten 6 on it",
    ]
    texts += ["at the end of ten 7 on it", "at the 8 of ten days on it"]
    rules = TemplateRules(similarity=0.85)
    rows = collect_by_doc_id(
        find_template_lines(create_documents_df(spark, texts), rules)
    )
    assert (
        [rows[doc_id]["text"] for doc_id in range(5)]
        == brute_force_filter_lines(texts, rules)
        == [""] * 5
    )


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents")
    rows = collect_by_doc_id(texts_without_boilerplate(spark, sample_dir))
    expected = brute_force_filter_lines(
        [document["text"] for document in documents], TemplateRules()
    )
    assert [rows[document["doc_id"]]["text"] for document in documents] == expected
    assert any(row["n_dropped_lines"] for row in rows.values())


def test_counts_duplicates_once_and_drops_only_emptied_documents(spark):
    rows = [(1, "copied\nagain")] * 6 + [
        (None, None),
        (2, ""),
        (3, "footer\n \nfooter"),
    ]
    rows += [
        (i, f"{word}\nfooter")
        for i, word in zip((None, 4, 4, 5), ("north", "south", "east", "west"))
    ]
    documents_df = create_df(spark, rows).withColumns(
        {"dropped": lit("mine"), "identity": lit(1)}
    )
    cleaned_df = drop_template_lines(documents_df)
    assert cleaned_df.columns == documents_df.columns
    expected = [*rows[:8], (None, "north"), (4, "south"), (4, "east"), (5, "west")]
    assert Counter(map(tuple, cleaned_df.collect())) == Counter(
        (*row, "mine", 1) for row in expected
    )


def test_empty_table(spark):
    assert find_template_lines(create_documents_df(spark, [])).collect() == []
