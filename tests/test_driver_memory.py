"""Tests that the driver JVM releases freed native memory to the OS."""

import platform
import re
from pathlib import Path

import pytest

from payrisk.runtime import scratch_tables, store_rows

BLOCKS, BLOCK_BYTES = 1500, 100_000


def get_resident_bytes(pid: int, addresses: list[int]) -> int:
    """Return the total RSS, in bytes, of the process's memory mappings that contain the given addresses."""
    mappings = re.findall(
        r"^(\w+)-(\w+) .*?^Rss: +(\d+)",
        Path(f"/proc/{pid}/smaps").read_text(),
        re.M | re.S,
    )
    regions = (
        (range(int(start, 16), int(end, 16)), int(rss_kb))
        for start, end, rss_kb in mappings
    )
    return 1024 * sum(
        rss_kb
        for region, rss_kb in regions
        if any(address in region for address in addresses)
    )


@pytest.mark.parametrize("table", ["lasting", "scratch"])
def test_storing_table_releases_freed_off_heap_memory(spark, table):
    assert (
        platform.libc_ver()[0] == "glibc"
    ), "This measures the pools of the GNU C library"
    unsafe = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    with scratch_tables(spark) as scratch:
        store = scratch if table == "scratch" else store_rows
        store(spark.range(3))
        blocks = [unsafe.allocateMemory(BLOCK_BYTES) for _ in range(BLOCKS)]
        for block in blocks:
            unsafe.setMemory(block, 1, BLOCK_BYTES)
        # Keep a few blocks allocated so glibc cannot trim its malloc arenas automatically.
        live_blocks = blocks[::-100]
        for block in set(blocks) - set(live_blocks):
            unsafe.freeMemory(block)

        rss_before = get_resident_bytes(pid, blocks)
        stored_df = store(spark.range(3))
        released_bytes = rss_before - get_resident_bytes(pid, blocks)
        for block in live_blocks:
            unsafe.freeMemory(block)

        assert released_bytes > 0.8 * BLOCKS * BLOCK_BYTES
        assert sorted(row.id for row in stored_df.collect()) == [0, 1, 2]


def test_store_rows_succeeds_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr("payrisk.memory._TRIM_COMMAND", "noSuchCommand")
    assert store_rows(spark.range(3)).count() == 3
