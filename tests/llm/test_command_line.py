"""Tests for running queries from the command line."""

import pytest

from meterline.llm.__main__ import COMMANDS, main
from tests.llm.corpus import read_sample_rows


def test_every_query_prints_help(capsys):
    for query in COMMANDS:
        with pytest.raises(SystemExit):
            main([query.__name__, "--help"])
        assert query.__doc__.split()[0] in capsys.readouterr().out


def test_writes_result_to_output_path(spark, small_dir, out):
    main(["conversation_texts", small_dir, out])
    rows = spark.read.parquet(out).collect()
    assert sorted((row.conv_id,) for row in rows) == sorted(
        set(read_sample_rows(small_dir, "conversations", "conv_id"))
    )
    assert all(row.text.startswith("<s>[") for row in rows)
