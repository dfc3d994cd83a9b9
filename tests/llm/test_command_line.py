import pytest

from cellmeter.llm.__main__ import main
from tests.llm.support import make_edge_case_rows


def test_query_output_is_published_and_never_overwritten(spark, odd_corpus, tmp_path):
    args = ["paragraph_fingerprints", odd_corpus, f"{tmp_path}/out"]
    main(args)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.columns == ["doc_id", "fingerprint"] and output_df.count() == len(
        make_edge_case_rows()
    )
    with pytest.raises(FileExistsError):
        main(args)
