"""The corpus pipeline, stage by stage, on documents made up for the test (the key among them too)."""

import os
import random

import pytest

import corpus_pipeline
from marketbars.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cuts string, row int"
SECRET = "password = Zx81kQpL0vRtWm3c"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, shouted junk, a near copy, a shared passage, a key, and odd rows."""
    good = {i: prose(i, 80) for i in range(60)}
    junk = {100 + i: prose(100 + i, 80).upper().replace(" ", "!! ") for i in range(40)}
    passage = prose(500, 70)
    extra = {200: good[0], 201: prose(201, 40) + " " + passage, 202: prose(202, 40) + " " + passage, 203: prose(203, 60) + " " + SECRET, 204: None, 205: ""}
    rows = [(i, t, "en", "s", None, "x", 1) for i, t in {**good, **junk, **extra}.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in (*good, *junk)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_the_rest(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, folder))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good = set(range(60)) | {201, 202, 203}
    assert good <= set(seen["quality"]) and not set(range(100, 140)) & set(seen["quality"])
    assert set(seen["near_duplicates"]) & (good | {200}) == good
    first, second = seen["repeated_passages"][201], seen["repeated_passages"][202]
    assert first == seen["near_duplicates"][201] and second.strip() == prose(202, 40)
    assert "Zx81" in seen["repeated_passages"][203] and "Zx81" not in seen["secrets"][203]
    assert all(seen["secrets"][i] == prose(i, 80) for i in range(60))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).toPandas()
    assert set(range(60)) <= set(rows["doc_id"]) and not set(rows["doc_id"]) & {200, *range(100, 140)}
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).count() == 0
