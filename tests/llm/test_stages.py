import pytest

import corpus_pipeline
from samefolk import Store
from samefolk.llm.stages import rows_per_stage, run_stages
from samefolk.runtime import folders
from samefolk.runtime.scratch import materialize
from tests.llm.corpus import write_corpus

DOCUMENTS = [(n, f"text {n}") for n in range(10)]


def evens(spark, docs, data_dir):
    return materialize(docs.filter("doc_id % 2 = 0"))


def small(spark, docs, data_dir):
    return docs.filter("doc_id < 5")


def broken(spark, docs, data_dir):
    raise RuntimeError("power cut")


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, caplog):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    work_dir = tmp_path / "work"
    with pytest.raises(RuntimeError, match="power cut"):
        run_stages(
            Store(spark, str(work_dir)), [("evens", evens), ("small", broken)], data_dir
        )
    for second_stage in (small, broken):
        store = Store(spark, str(work_dir))
        result = run_stages(
            store, [("evens", broken), ("small", second_stage)], data_dir
        )
        assert sorted(row.doc_id for row in result.collect()) == [0, 2, 4]
        assert rows_per_stage(store) == {"evens": 5, "small": 3}
    assert (
        list((work_dir / "evens").rglob("*.parquet"))
        and "no longer needed" in caplog.text
    )


@pytest.mark.parametrize("keep_all", [False, True])
def test_retains_only_requested_tables_on_disk(spark, tmp_path, keep_all):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    work_dir = tmp_path / "work"
    scratch_before = folders.find(spark, folders.get_shared_folder(spark), "*")
    run_stages(
        Store(spark, str(work_dir)),
        [("evens", evens), ("small", small)],
        data_dir,
        keep_all,
    )
    tables = {
        file.relative_to(work_dir).parts[0] for file in work_dir.rglob("*.parquet")
    }
    assert tables == ({"evens", "small"} if keep_all else {"small"})
    assert folders.find(spark, folders.get_shared_folder(spark), "*") == scratch_before


def test_rejects_store_from_different_run(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    store = Store(spark)
    run_stages(store, [("evens", evens)], data_dir)
    for stages, input_dir in [
        ([("small", small)], data_dir),
        ([("evens", evens)], f"{data_dir}/b"),
    ]:
        with pytest.raises(ValueError, match="holds the stages"):
            run_stages(store, stages, input_dir)


def test_store_preserves_training_order_for_packing(spark, small_dir):
    store = Store(spark)
    chunks = run_stages(store, corpus_pipeline.STAGES[-2:], small_dir, keep_all=True)
    first_chunks = chunks.filter("start = 0").orderBy("sequence_id", "offset").collect()
    files = sorted(store.read("mixing").inputFiles())
    mixed_ids = [
        row.doc_id for file in files for row in spark.read.parquet(file).collect()
    ]
    assert [chunk.doc_id for chunk in first_chunks] == mixed_ids != sorted(mixed_ids)
