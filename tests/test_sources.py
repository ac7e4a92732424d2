"""Typed reading and snapshotting of the source tables."""

import os
import tempfile

from framelabels.schema import TABLE_SCHEMAS
from framelabels.sources.tables import read_tables, snapshot_tables
from tests.compare import duck_connection


def test_snapshot_keeps_every_row_and_type(spark, data_root):
    source = os.path.join(data_root, "odd")
    t = read_tables(spark, source)
    target = tempfile.mkdtemp(prefix="framelabels-snap-")
    got = {r.table_name: r.row_count for r in snapshot_tables(t, target).collect()}
    con = duck_connection(source)
    want = {name: con.execute(f"SELECT count(*) FROM {name}").fetchone()[0] for name in TABLE_SCHEMAS}
    assert got == want
    again = read_tables(spark, target)
    for name, df in again.by_name().items():
        assert [(f.name, f.dataType) for f in df.schema] == [
            (f.name, f.dataType) for f in TABLE_SCHEMAS[name]
        ]
    # A rerun replaces each snapshot whole.
    rerun = {r.table_name: r.row_count for r in snapshot_tables(t, target).collect()}
    assert rerun == want
