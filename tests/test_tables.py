"""Scans of the stored-lines table: pruning by kind must not change the entities."""

from __future__ import annotations

from pyspark.sql import functions as F

from entityframe.plans.common import store_entities

KEY = ["kind", "key_id", "key_name", "parent_kind", "parent_id", "parent_name", "load_no", "line_no"]


def test_kind_pruned_scan_equals_filtered_full_scan(spark, tables):
    for kind in ("test", "order"):
        pruned = store_entities(spark, tables, [kind]).select(*KEY)
        full = store_entities(spark, tables).where(F.col("kind") == kind).select(*KEY)
        assert pruned.exceptAll(full).count() == 0
        assert full.exceptAll(pruned).count() == 0
        assert pruned.count() > 0
