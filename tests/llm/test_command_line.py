import pytest

from cubbyhouse.llm.__main__ import main
from cubbyhouse.llm.queries import document_digests
from tests.llm.test_manifests import SCHEMA, brute_force
from tests.support import assert_same_rows


def test_writes_full_query_result(spark, sample_source, tmp_path):
    main(
        ["document_digests", "--source", sample_source, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), document_digests(spark, sample_source)
    )


def test_published_root_detects_manifest_rebuilt_for_altered_copy(
    spark, make_corpus, tmp_path
):
    original = [(1, "web", "en", 4, "text"), (2, "web", "en", 4, "more")]
    # The second row is corrupted for the test.
    altered = [original[0], (2, "web", "en", 4, "less")]
    copy_path = make_corpus(documents=spark.createDataFrame(altered, SCHEMA))
    manifest_path = f"{tmp_path}/manifest"
    main(["dataset_manifest", "--source", copy_path, "--output", manifest_path], spark)
    for published_rows, finding in ((altered, "intact"), (original, "altered")):
        root_hash = brute_force(published_rows)[0][3]
        output_path = f"{tmp_path}/{finding}"
        main(
            [
                "copy_findings",
                "--source",
                copy_path,
                "--manifest",
                manifest_path,
                "--root",
                root_hash,
                "--output",
                output_path,
            ],
            spark,
        )
        assert sorted(spark.read.parquet(output_path).collect()) == [
            (1, finding),
            (2, finding),
        ]


def test_copy_findings_requires_manifest(capsys):
    with pytest.raises(SystemExit):
        main(["copy_findings", "--source", "anywhere", "--output", "nowhere"])
    assert "needs --manifest" in capsys.readouterr().err
