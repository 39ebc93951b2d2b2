import pyarrow.parquet as pq
import pytest

from fareledger.llm import tables
from fareledger.llm.__main__ import main


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_prints_and_saves_query_result(spark, small_dir, tmp_path, capsys):
    main(["secrets", "--data", small_dir, "--save", f"{tmp_path}/secrets"])
    assert "n_assign" in capsys.readouterr().out
    assert (
        len(pq.read_table(tmp_path / "secrets"))
        == tables.documents(spark, small_dir).count()
    )
