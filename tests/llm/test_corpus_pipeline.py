"""The pipeline from documents to a training mix, stage by stage, on made-up texts."""

import random

import corpus_pipeline as pipeline
from tests.llm.texts import edited, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def tables(spark, folder):
    """Documents with planted faults, and what each stage should make of them."""
    rng = random.Random(12)
    clean = {i: prose(rng, 120) for i in range(40)}
    passage = prose(rng, 40, mark="q")
    notice = prose(rng, 30, mark="n")
    texts = clean | {
        100: "too short",
        101: None,
        102: "",
        103: "again and again " * 60,
        110: clean[3],
        111: edited(rng, clean[4], 2),
        120: f"{clean[5][:300]} {passage} {prose(rng, 80, mark='z')}",
        130: f"{notice}\n{prose(rng, 90, mark='a')}",
        131: f"{prose(rng, 90, mark='b')}\n{notice}",
    }
    rows = [(i, t, "xx" if i % 2 else None, "one" if i % 3 else None, len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts, notice


def test_each_stage_takes_out_its_own_faults(spark, tmp_path):
    texts, notice = tables(spark, tmp_path)
    docs = spark.read.schema(DOCUMENTS).parquet(f"{tmp_path}/documents.parquet")
    left = dict(texts)
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == [c.split(" ")[0] for c in DOCUMENTS.split(", ")]
        if name == "quality":
            for i in (100, 101, 102, 103):
                del left[i]
        elif name == "lines":
            del left[110]  # its only line is that of document 3
            left[131] = left[131].replace(f"\n{notice}", "")
        elif name == "near-duplicates":
            del left[111]
        else:
            del left[120]
        found = {r.doc_id: r for r in docs.collect()}
        assert {i: r.text.strip() for i, r in found.items()} == left
        assert all(r.n_chars == len(r.text) and r.kept == "x" for r in found.values())
    mixed = pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(left) and all(r.text.strip() == left[r.doc_id] for r in mixed)


def test_whole_run_without_documents(spark, tmp_path):
    tables(spark, tmp_path / "some")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{tmp_path}/some/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{tmp_path}/some/documents.parquet").drop("kept").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
