"""Check error bounds and invariants for jobs whose exact output is unspecified."""

import unicodedata
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col

from doorstep.functions.projection import utm_to_lonlat
from doorstep.plain_sql import load_statements
from doorstep.plans import layout, misplacement, profiling, quality
from doorstep.sources.register import Register
from tests.support import decode
from tests.support.build import address, box, polygon, write_tables
from tests.support.compare import collect_by_key, run_sql
from tests.support.expected import addresses_of, boundary_offset_m


def group_by_region(data_dir: str) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in addresses_of(data_dir).values():
        groups[row["region_code"]].append(row)
        groups[None].append(row)
    return groups


def auc(labeled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([s for s, label in labeled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_offset_quantiles(spark, data_dir):
    actual = collect_by_key(
        quality.approx_offset_quantiles(spark, data_dir), "region_code", "fraction"
    )
    for region, rows in group_by_region(data_dir).items():
        offsets = np.sort([row["offset"] for row in rows if row["offset"]])
        for fraction in quality.OFFSET_QUANTILES if len(offsets) else ():
            row = actual.pop((region, fraction))
            ranks = 1 + np.flatnonzero(
                np.isclose(offsets, row["offset_m"], rtol=1e-9, atol=1e-6)
            )
            assert row["outside_count"] == len(offsets)
            assert (
                np.abs(ranks - fraction * len(offsets)).min() <= 0.01 * len(offsets) + 1
            )
    assert not actual


def test_distinct_counts(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in profiling.approx_distinct_counts(spark, data_dir).collect()
    }
    assert set(actual) == set(group_by_region(data_dir))
    for region, rows in group_by_region(data_dir).items():
        street_names = {
            unicodedata.normalize("NFC", row["odonimo"] or "").upper() for row in rows
        }
        exact_counts = [
            len({row["progressivo_accesso"] for row in rows} - {None}),
            len({" ".join(name.split()) for name in street_names} - {""}),
            len({row["point"] for row in rows} - {None}),
        ]
        assert actual[region][0] == len(rows)
        assert actual[region][1:] == pytest.approx(exact_counts, rel=0.03)


def test_hilbert_ranges(spark, data_dir):
    keys = np.array(
        [
            row["hilbert_key"]
            for row in run_sql(data_dir, load_statements()["hilbert_sort"])
        ]
    )
    ranges = sorted(layout.approx_hilbert_ranges(spark, data_dir).collect())
    assert [row.range_no for row in ranges] == list(range(16))
    assert [0, *(row.key_to for row in ranges)] == [
        *(row.key_from for row in ranges),
        2**32,
    ]
    for row in ranges:
        assert row.address_count == ((row.key_from <= keys) & (keys < row.key_to)).sum()
        assert (row.xmin is None) == (row.address_count == 0)
        assert (keys < row.key_from).mean() <= row.range_no / 16 + 0.01
        assert (keys <= row.key_from).mean() >= row.range_no / 16 - 0.01


def test_review_sample(spark, data_dir):
    actual = collect_by_key(quality.sample_for_review(spark, data_dir), "row_id")
    assert set(actual) == {
        i for i, row in addresses_of(data_dir).items() if row["flagged"]
    }
    strata = defaultdict(list)
    for row in actual.values():
        strata[row["region_code"], row["metodo"]].append(row)
    for rows in strata.values():
        weights = [row["weight"] for row in rows if row["sampled"]]
        assert {row["stratum_count"] for row in rows} == {len(rows)}
        assert (len(weights), sum(weights)) == (
            min(10, len(rows)),
            pytest.approx(len(rows)),
        )
    assert (
        collect_by_key(quality.sample_for_review(spark, data_dir), "row_id") == actual
    )
    assert (
        collect_by_key(quality.sample_for_review(spark, data_dir, seed=1), "row_id")
        != actual
    )


def test_diagnoses_each_coordinate_error_cause(spark, tmp_path):
    points = [
        (12.49, 41.86),
        (0, "-0"),
        (41.86, 12.49),
        (-12.49, -41.86),
        (790_000, 4_640_000),
    ]
    points += [(700_000, 4_640_000), (12.6, 41.86), (1e300, 1e300)]
    data_dir = write_tables(
        tmp_path,
        address_rows=[address(i, "a", *point) for i, point in enumerate(points)],
        boundary_shapes=[(1, "a", "A", polygon(box(12.48, 41.85, 12.5, 41.87)))],
    )
    assert sorted(
        misplacement.diagnose_coordinate_errors(spark, data_dir).collect()
    ) == [
        (1, "zero", None, None),
        (2, "swapped", 12.49, 41.86),
        (3, "sign", 12.49, 41.86),
        (4, "projected", pytest.approx(12.4937149), pytest.approx(41.8587727)),
        *((i, "misplaced", None, None) for i in (5, 6, 7)),
    ]


def test_diagnosis_uses_first_correction_within_tolerance(spark, data_dir):
    x, y = col("longitude"), col("latitude")
    utm_df = (
        Register(spark, data_dir)
        .located()
        .filter(x.between(1e3, 2e6) & y.between(1e3, 9e6))
    )
    converted_rows = utm_df.select("row_id", *utm_to_lonlat(x, y)).collect()
    lonlat_by_id = {row[0]: row[1:] for row in converted_rows}
    expected = []
    for i, row in addresses_of(data_dir).items():
        if row["flagged"]:
            point, code = row["point"], row["codice_istat"]
            candidates = [("swapped", point[::-1]), ("sign", tuple(map(abs, point)))]
            candidates += [("projected", lonlat_by_id[i])] if i in lonlat_by_id else []
            matches = [
                (cause, *coords)
                for cause, coords in candidates
                if boundary_offset_m(data_dir, code, coords) <= 110
            ]
            fallback = "zero" if point == (0, 0) else "misplaced", None, None
            expected.append((i, *[*matches, fallback][0]))
    actual = misplacement.diagnose_coordinate_errors(spark, data_dir).collect()
    assert sorted(actual) == sorted(expected)
