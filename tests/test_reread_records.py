"""Records that consumer groups read again after a reset."""

from keyloom.plans import reports


def test_ranges_hold_their_offsets_once(spark, monkeypatch):
    monkeypatch.setattr(reports, "OFFSET_BLOCK", 4)
    offsets = [o for o in range(30) if o % 7]
    log = spark.createDataFrame([("t", 0, o) for o in offsets + offsets[:9]], "topic string, partition int, offset long")
    bounds = [(0, 30), (3, 4), (4, 8), (5, 21), (7, 8), (28, 40)]
    ranges = spark.createDataFrame([("t", 0, a, b) for a, b in bounds], "topic string, partition int, to_offset long, until long")
    found = {b: [] for b in bounds}
    for r in reports.records_in_ranges(log, ranges).collect():
        found[r.to_offset, r.until] += r.offsets
    assert {b: sorted(o) for b, o in found.items()} == {(a, b): [o for o in offsets if a <= o < b] for a, b in bounds}


def test_records_read_again_are_counted_without_their_table(spark, small_dir):
    """The table has a row per reset and record, far more than the log."""
    history = reports.consumer_group_history(spark, small_dir)
    assert not [f for f in history.inputFiles() if "reread" in f]
