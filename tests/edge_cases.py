"""Thirteen synthetic snapshots over three hours, each covering an error-prone rule."""

from tests.rows import snapshot

EDGE_ROWS = [
    # Empty, then full and renamed, then a mismatched total and a null name.
    snapshot(1, 50, 0, name="Old", temp_C=4.0),
    snapshot(1, 55, 10, name="New", mechanical=6, ebike=4, temp_C=6.0),
    snapshot(1, 60, 5, name=None, mechanical=3, ebike=1),
    # Over capacity, then a negative count, then valid.
    snapshot(2, 50, 12, temp_C=4.0),
    snapshot(2, 55, -1, capacity=20, temp_C=6.0),
    snapshot(2, 60, 4, capacity=20),
    # Always closed, and the only station reporting in the last hour.
    snapshot(3, 50, 0, status="CLOSED", temp_C=4.0),
    snapshot(3, 120, 0, status="CLOSED", temp_C=2.0),
    # A zero-capacity station counts as empty, not full.
    snapshot(4, 50, 0, capacity=0, temp_C=4.0),
    # A duplicate key and an unexpected status.
    snapshot(5, 60, 3),
    snapshot(5, 60, 3, second=20),
    snapshot(5, 55, 3, status="MAINT", temp_C=6.0),
    # A null bike count leaves the flags null.
    snapshot(6, 50, None, mechanical=1, ebike=1, temp_C=4.0),
]
