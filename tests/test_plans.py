"""Plan shape: no input-sized single-partition window, pruned scans, Python only in the forest."""

from iolens.plans import views as V


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_features_never_use_a_single_partition(spark, small_dir):
    for df in (V.fleet_rolling(spark, small_dir), V.device_rolling(spark, small_dir), V.near_duplicates(spark, small_dir)):
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only rows already reduced to one per partition may gather in one task:
                # the running offsets of the range partitions, or partial sums of a global aggregate.
                nxt = lines[i + 1]
                assert "keys=[_part" in nxt or "partial_" in nxt, "\n".join(lines[i : i + 3])
        assert "PythonUDF" not in "\n".join(lines) and "ArrowEvalPython" not in "\n".join(lines)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(V.category_violations(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "soc_model" in scan and "latency_write_p99_ms" not in scan


def test_rule_results_start_from_the_cleaned_table(spark, small_dir):
    views = (V.threshold_flags, V.compound_flags, V.rule_flags, V.rule_rate, V.root_causes, V.root_cause_counts, V.coarse_causes)
    for view in (*views, V.device_group_rates, V.run_health, V.device_daily, V.firmware_rates):
        plan = _plan(view(spark, small_dir))
        assert "ExistingRDD" not in plan, view.__name__  # a checkpoint would hide unused columns from the scan
        assert "host_writes_mb" not in plan, view.__name__
