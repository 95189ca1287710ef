"""Streamed tables equal the batch ones for input split into shuffled files."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gustguard import jobs
from gustguard.streaming import weather as SW


def _assert_same(a, b):
    assert a.schema.simpleString() == b.schema.simpleString() or sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_folder(data_root, tmp_path_factory):
    """sf0.001 with csv_lines and nwp_snapshots split into shuffled part files, headers last."""
    src = data_root / "sf0.001"
    out = tmp_path_factory.mktemp("split")
    for name in ("folder_listing", "park_info_json"):
        pq.write_table(pq.read_table(src / f"{name}.parquet"), out / f"{name}.parquet")
    lines = pq.read_table(src / "csv_lines.parquet").to_pandas().sample(frac=1.0, random_state=3)
    data, headers = lines[lines.line_no > 0], lines[lines.line_no == 0]
    (out / "csv_lines.parquet").mkdir()
    parts = [data.iloc[i::3] for i in range(3)] + [headers]
    for i, part in enumerate(parts):
        part.to_parquet(out / "csv_lines.parquet" / f"part-{i}.parquet", index=False)
    snaps = pq.read_table(src / "nwp_snapshots.parquet")
    files = sorted(set(snaps.column("source_file").to_pylist()), reverse=True)
    (out / "nwp_snapshots.parquet").mkdir()
    # Larger file names arrive first, so smaller ones must replace their values.
    for i in range(4):
        names = pa.array(files[len(files) * i // 4:len(files) * (i + 1) // 4])
        part = snaps.filter(pc.is_in(snaps.column("source_file"), value_set=names))
        pq.write_table(part, out / "nwp_snapshots.parquet" / f"part-{i}.parquet")
    return str(src), str(out)


def test_streamed_weather_equals_batch(spark, split_folder, tmp_path):
    src, folder = split_folder
    root = str(tmp_path / "run")
    assert SW.current_site_weather(spark, root).collect() == []
    SW.land_site_weather(spark, folder, root, max_files_per_trigger=1)
    _assert_same(SW.current_site_weather(spark, root), jobs.build_site_weather(spark, src))
