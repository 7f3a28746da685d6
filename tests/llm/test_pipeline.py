"""The corpus pipeline's stages on odd rows: what each keeps, and that it returns documents as they came."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHES = ["lines", "runs", "flags", "text_hash", "n_lines", "language", "document", "kept", "cluster", "tokens", "item_id"]


def made_up_text(rng, n=80):
    """English-looking text (made up for the test)."""
    words = "the and of house water light over under window garden morning people walked slowly against river stone".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def odd_documents(spark):
    rng = random.Random(3)
    shared = "this line is long enough and many documents share it"
    texts = [made_up_text(rng) for _ in range(40)]
    texts += [f"{made_up_text(rng)}\n{shared}" for _ in range(8)]
    texts += [texts[0], texts[1] + " end", None, "", "\n\n", "12345 !!!", made_up_text(rng, 60_000), "x" * 300_000]
    rows = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)] + [(5, texts[5], "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"concat('own ', doc_id) as {name}" for name in CLASHES]), texts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_keeps_the_columns(spark, sf_small, name, stage):
    docs, texts = odd_documents(spark)
    found = stage(spark, docs, sf_small)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert all(row[clash] == f"own {row.doc_id}" for row in rows for clash in CLASHES)
    kept = {row.doc_id: row.text for row in rows}
    if name == "language":
        assert not {50, 51, 52, 53} & set(kept) and len(set(range(48)) - set(kept)) <= 2
    if name == "line_dedup":
        assert len(rows) == docs.count()
        assert [i for i in range(40, 48) if "many documents share it" in kept[i]] == [47]
        assert all(kept[i] == texts[i] for i in range(len(texts)) if not 40 <= i < 47)
    if name == "near_duplicates":
        assert set(range(len(texts))) - set(kept) == {48, 49} and sum(row.doc_id == 5 for row in rows) == 2
    if name == "decontamination":
        assert len(rows) == docs.count()


def test_the_last_stage_packs_every_token(spark, sf_small):
    docs, texts = odd_documents(spark)
    found = corpus_pipeline.pack_sequences(spark, docs, sf_small).collect()
    assert {row.doc_id for row in found} == set(range(len(texts)))
    places = sorted((row.sequence_id, row.offset, row.length) for row in found)
    for (sequence, offset, length), after in zip(places, places[1:]):
        assert offset + length <= 2048 and after[:2] in ((sequence, offset + length), (after[0], 0))


def test_empty_tables_give_empty_results(spark, sf_small):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
