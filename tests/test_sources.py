"""Stored tables are read from Parquet or JSON lines."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from skein.plans import catalog
from skein.sources import read_table


def test_jobs_read_json_tables(spark, odd, tmp_path):
    for name in ("raw_posts", "page_includes"):
        read_table(spark, odd, name).write.json(f"{tmp_path}/{name}.json")
    from_json, from_parquet = (catalog.clean_posts(spark, str(folder)) for folder in (tmp_path, odd))
    texts = [sorted(map(str, df.selectExpr("to_json(struct(*))").collect())) for df in (from_json, from_parquet)]
    assert texts[0] == texts[1] != []


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "raw_posts")
