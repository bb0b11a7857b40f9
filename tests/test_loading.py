"""Landing of event files: every readable top-level file once, files of
differing schemas combined by name, unreadable files skipped and reported,
new files appended exactly once, and raw documents that parse back to the
rows they came from."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adlytics import jobs, schemas
from adlytics.sources import landing
from tests.conftest import data_dir
from tests.helpers import diff, rows_of_spark


def _events_table():
    return pq.read_table(f"{data_dir()}/odd/ad_events.parquet")


def _folder(scratch: str, parts: int = 3) -> tuple[str, int]:
    """A table folder whose ad_events.parquet is a folder of event files:
    `parts` slices of the odd-rows copy, one file lacking payload and
    context, and files that must not be read."""
    events = _events_table()
    root = f"{scratch}/tables"
    folder = f"{root}/ad_events.parquet"
    os.makedirs(f"{folder}/nested")
    step = -(-events.num_rows // parts)
    for n in range(parts):
        pq.write_table(events.slice(n * step, step), f"{folder}/part-{n}.parquet")
    narrow = events.select(["event_name", "event_created_at"]).slice(0, 7)
    pq.write_table(narrow, f"{folder}/Narrow.parquet")
    pq.write_table(events.slice(0, 5), f"{folder}/nested/inner.parquet")
    with open(f"{folder}/notes.txt", "w") as out:
        out.write("not an event file")
    # Made-up bytes for the test: a file that claims to be Parquet but is not.
    with open(f"{folder}/broken.parquet", "wb") as out:
        out.write(b"PAR1 this is not a parquet file")
    return root, events.num_rows + narrow.num_rows


def test_land_event_files_reads_each_top_level_file_once(spark, scratch_dir):
    root, expected = _folder(scratch_dir)
    raw = jobs.land_event_files(spark, root)
    assert raw.columns == ["event_name", "event_created_at", "event_data", "event_context"]
    assert raw.count() == expected
    assert raw.where(F.col("event_data").isNull() & F.col("event_context").isNull()).count() >= 7
    # A rerun replaces the table instead of adding to it.
    assert jobs.land_event_files(spark, root).count() == expected


def test_event_load_report_lists_every_parquet_file(spark, scratch_dir):
    root, expected = _folder(scratch_dir)
    report = {r["file_name"]: (r["rows"], r["status"])
              for r in jobs.event_load_report(spark, root).collect()}
    assert set(report) == {"part-0.parquet", "part-1.parquet", "part-2.parquet",
                           "Narrow.parquet", "broken.parquet"}
    assert report["broken.parquet"] == (0, "skipped")
    assert report["Narrow.parquet"] == (7, "loaded")
    assert sum(rows for rows, status in report.values() if status == "loaded") == expected


def test_land_new_event_files_appends_each_file_once(spark, scratch_dir):
    events = _events_table()
    root = f"{scratch_dir}/tables"
    folder = f"{root}/ad_events.parquet"
    os.makedirs(folder)
    half = events.num_rows // 2
    pq.write_table(events.slice(0, half), f"{folder}/a.parquet")
    assert jobs.land_new_event_files(spark, root).count() == half
    assert jobs.land_new_event_files(spark, root).count() == half
    pq.write_table(events.slice(half), f"{folder}/b.parquet")
    incremental = jobs.land_new_event_files(spark, root)
    full = jobs.land_event_files(spark, root)
    got, want = rows_of_spark(incremental), rows_of_spark(full)
    assert got == want, diff(got, want)


def test_raw_documents_parse_back_to_their_rows(spark):
    root = f"{data_dir()}/odd"
    documents = jobs.pack_event_documents(spark, root)
    back = documents.select(F.from_json("line", schemas.EVENT).alias("e")).select("e.*")
    source = landing.read_event_files(spark, [f"{root}/ad_events.parquet"]).select(
        *[f.name for f in schemas.EVENT.fields])
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0
    assert source.exceptAll(back).count() == 0
    sample = documents.first()["line"]
    for key in ("event_name", "event_created_at", "event_data", "event_context"):
        assert f'"{key}"' in sample


def _widened(typ):
    """The same type with decimals written as doubles and 32-bit integers
    as 64-bit ones, at every depth."""
    import pyarrow as pa

    if pa.types.is_struct(typ):
        return pa.struct([pa.field(f.name, _widened(f.type)) for f in typ])
    if pa.types.is_list(typ):
        return pa.list_(_widened(typ.value_type))
    if pa.types.is_decimal(typ):
        return pa.float64()
    if typ == pa.int32():
        return pa.int64()
    return typ


def test_files_with_other_field_types_are_converted_not_dropped(spark, scratch_dir):
    events = _events_table().slice(0, 300)
    widened = events.cast(pa.schema([pa.field(f.name, _widened(f.type)) for f in events.schema]))
    for name, second in (("mixed", widened), ("same", events)):
        folder = f"{scratch_dir}/{name}/ad_events.parquet"
        os.makedirs(folder)
        pq.write_table(events, f"{folder}/a.parquet")
        pq.write_table(second, f"{folder}/b.parquet")
    mixed = jobs.land_event_files(spark, f"{scratch_dir}/mixed")
    same = jobs.land_event_files(spark, f"{scratch_dir}/same")
    assert mixed.count() == 2 * events.num_rows
    got, want = rows_of_spark(mixed), rows_of_spark(same)
    assert got == want, diff(got, want)
    report = {r["file_name"]: r["rows"] for r in
              jobs.event_load_report(spark, f"{scratch_dir}/mixed").collect()}
    assert report == {"a.parquet": events.num_rows, "b.parquet": events.num_rows}
