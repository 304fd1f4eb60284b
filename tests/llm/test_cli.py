import pyarrow.parquet as pq
import pytest

from crosstally.llm.cli import JOBS, main

# The main output column of each job.
OUTPUT_COLUMN_BY_COMMAND = {
    "filter-urls": "verdict",
    "clean": "clean_text",
    "score": "score",
    "fingerprint": "fingerprint",
    "group-duplicates": "component_id",
    "remove-repeats": "text",
    "deidentify": "text",
    "mix": "text",
    "format-chats": "transcript",
    "pack": "ids",
}


@pytest.mark.parametrize("job", JOBS)
def test_each_job_writes_its_output_column(spark, data_root, tmp_path, job):
    main([job, str(data_root / "sf0.001"), str(tmp_path / "result")])
    assert any(
        pq.read_table(tmp_path / "result")[OUTPUT_COLUMN_BY_COMMAND[job]].to_pylist()
    )


def test_rejects_existing_output_directory_without_modifying_it(
    spark, data_root, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(SystemExit):
        main(["clean", str(data_root / "sf0.001"), str(tmp_path)])
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]
