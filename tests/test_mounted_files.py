"""Tests for executor-side listing, reading and writing of many small files on mounted storage."""

import gzip

import pytest

from ledgerloom.sources import mounted
from ledgerloom.sources.files import Location
from ledgerloom.sources.wide_files import read_wide_cells
from tests.support import to_multiset, make_df


def write_matrix(root, ticker: str, content: bytes, filename: str = "a.csv") -> None:
    partition_dir = root / "statement_type=income" / f"ticker={ticker}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_bytes(content)


def test_reads_directory_tree_without_listing_files_on_driver(spark, tmp_path):
    tickers = [f"{n:04d}" for n in range(1_100)]
    for ticker in tickers:
        write_matrix(tmp_path, ticker, f",2025-12-31\nX,{ticker}\n".encode())
    for hidden_file in ("_notes.csv", ".a.csv", "b.csv._COPYING_"):
        write_matrix(tmp_path, "0000", b",2025-12-31\nY,1\n", hidden_file)
    cells_df = read_wide_cells(spark, str(tmp_path))
    assert cells_df.inputFiles() == []
    assert to_multiset(cells_df.select("ticker", "value")) == to_multiset(
        [(name, int(name)) for name in tickers]
    )


def test_mounted_and_non_mounted_reads_return_same_cells(spark, tmp_path, monkeypatch):
    # The malformed content in these files is synthetic.
    write_matrix(
        tmp_path,
        "A",
        b',2025-12-31,,TTM,\n\nX,"12"34,,1\n"Y\n""y""","",5"\n\xff,1,2,3,4',
    )
    write_matrix(
        tmp_path,
        "B %25",
        "\N{BYTE ORDER MARK}line_item,2025-12-31\r\n x,1\r\n".encode(),
    )
    write_matrix(tmp_path, "C", b"")
    write_matrix(tmp_path, "LARGE", b",2025-12-31\n" + (b"x" * 200_000 + b",1\n") * 6)
    mounted_cells = to_multiset(read_wide_cells(spark, str(tmp_path)))
    monkeypatch.setattr(Location, "mounted_path", lambda self: None)
    assert mounted_cells == to_multiset(read_wide_cells(spark, str(tmp_path)))
    assert mounted_cells.total() == 17


def test_reads_gzip_compressed_matrix(spark, tmp_path):
    write_matrix(tmp_path, "A", gzip.compress(b",2025-12-31\nX,1\n"), "a.csv.gz")
    assert to_multiset(
        read_wide_cells(spark, str(tmp_path)).select("ticker", "value")
    ) == to_multiset([("A", 1)])


def test_partitioned_write_round_trips_special_keys_and_never_overwrites(
    spark, tmp_path
):
    tickers = ["0700", "a/b=c", "50% +", "..", "商\n"]
    partition_cols = ["statement_type", "ticker"]
    rows = [
        ("income", ticker, line)
        for ticker in tickers
        for line in (",2025-12-31", "X,1")
    ]
    lines_df = make_df(rows, "statement_type string, ticker string, line string")
    sorted_df = lines_df.repartition(2, *partition_cols).sortWithinPartitions(
        *partition_cols, "line"
    )
    mounted.write_partitioned_lines(
        sorted_df, partition_cols, f"{tmp_path}/wide", "a.csv"
    )
    cells_df = read_wide_cells(spark, f"{tmp_path}/wide")
    assert to_multiset(cells_df.select("ticker", "value")) == to_multiset(
        [(ticker, 1) for ticker in tickers]
    )
    with pytest.raises(FileExistsError):
        mounted.write_partitioned_lines(
            sorted_df, partition_cols, f"{tmp_path}/wide", "a.csv"
        )
