"""The command line runs queries, reports and the stream end to end."""

import os
import tempfile

from cabsight.cli import main
from cabsight.sources import tables


def test_query_and_report_commands(spark, sf0001, capsys):
    assert main(["query", "read_zone_lookup", "--tables", sf0001, "--show", "1"]) == 0
    assert "zone_location_id" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "revenue")
    assert main(["report", "revenue", "--tables", sf0001, "--out", out]) == 0
    assert "rows read" in capsys.readouterr().out
    assert any(p.endswith(".csv") for p in os.listdir(out))


def test_stream_command_runs_once(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-stream-"), "curated")
    assert main(["stream", "--tables", sf0001, "--out", out, "--once"]) == 0
    assert spark.read.parquet(os.path.join(out, "clean")).count() > 0
