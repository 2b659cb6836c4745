"""Every operator on missing values, repeated rows, a very long text, an empty table and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billflow.llm import context_trees, decontamination, fingerprints, language, mixing, near_duplicates, personal_data, repeated_bytes, repeated_words

#: Names that operators use for columns of their own.
CLASHING = (
    "id value list gram context first last anchor spans asked start end size run at within shard slot sketch class_id component kept kept_id "
    "n_words hit_spans hit_items fingerprint personal_data lang_pred lang_score words parts"
).split()

OPERATORS = {
    "fingerprints": lambda d: fingerprints.add_fingerprints(d, {"fingerprint": "text"}),
    "personal data": personal_data.find_personal_data,
    "masked personal data": personal_data.mask_personal_data,
    "benchmark passages": lambda d: decontamination.find_passages(d, d.select(F.col("doc_id").alias("item_id"), F.left("text", F.lit(90)).alias("text"))),
    "places in a mixture": lambda d: mixing.mix(d)[0],
    "near-duplicates": near_duplicates.duplicate_groups,
    "languages": lambda d: language.identify(d, language.learn(d)),
    "repeated bytes": repeated_bytes.remove_repeated_bytes,
    "repeated passages": repeated_words.remove_repeated_passages,
    "scores": lambda d: context_trees.score(d, F.col("lang") == "en"),
}


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows; ids are missing twice and one lies at the end of their range."""
    long = " ".join(f"word{i * i % 997}" for i in range(40000))
    passage = " ".join(f"part{i}" for i in range(60))
    rows = [
        (1, passage, "en", "a", 1), (1, passage, "en", "a", 1), (None, passage + " more", "en", None, None), (None, "short", None, "a", 2),
        (2, None, "en", "a", 0), (3, "", None, None, 0), ((1 << 63) - 1, long, "de", "a", None), (-5, long, "de", "b", 9), (4, "ß 🙂", "de", "b", 3),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({name: F.lit("own") for name in CLASHING})


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(odd, name):
    assert len(OPERATORS[name](odd).collect()) == odd.count()
    assert OPERATORS[name](odd.where("false")).collect() == []


def test_rows_with_the_same_id_and_text_count_as_one_text(odd):
    for operator in (repeated_bytes.remove_repeated_bytes, repeated_words.remove_repeated_passages):
        rows = [(r["id"], r["n_removed"], r["n_symbols"]) for r in operator(odd).collect()]
        assert [removed for id, removed, _ in rows if id == 1] == [0, 0]
        assert sorted(removed > 0 for id, removed, _ in rows if id is None) == [False, True]
        assert [removed == n for id, removed, n in rows if id == (1 << 63) - 1] == [True]


def test_mixture_takes_rows_whose_id_repeats_or_is_missing(spark, odd, sf0001):
    goals = {r["source"]: round(r["target"]) for r in mixing.mix(odd)[1].collect()}
    stage = corpus_pipeline.STAGES[-1][1]
    taken = dict.fromkeys(goals, 0)
    for piece in stage(spark, odd, sf0001).collect():
        taken[piece["source"]] += len(piece["text"].split())
    assert taken == goals
    assert stage(spark, odd.where("false"), sf0001).collect() == []


def test_every_row_has_its_share_of_the_mixture(spark, odd, tmp_path):
    odd.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    assert mixing.mixture_shares(spark, str(tmp_path)).count() == 2 * odd.count()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_the_columns(spark, odd, sf0001, stage):
    assert stage[1](spark, odd, sf0001).columns == odd.columns
    assert stage[1](spark, odd.where("false"), sf0001).collect() == []
