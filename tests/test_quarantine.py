"""Faults of rejected frames, on texts made up for the test."""

from ticktape.plans.feed import frame_quarantine_summary

TIME = '"time":"2026-03-02T00:00:00Z"'
FAULTS = {
    '{"type":"ticker"': "not_json",
    " ": "not_json",
    "[1]": "not_object",
    "null": "not_object",
    "{}": "no_type",
    '{"type":null}': "not_ticker",
    '{"type":"ticker","price":null,"flag":1}': "no_time",
    f'{{"type":"ticker",{TIME},"price":null,"size":1}}': "null_value",
    f'{{"type":"ticker",{TIME},"price":"x","flag":1}}': "bad_value",
    f'{{"type":"ticker",{TIME},"flag":1}}': "unknown_key",
    f'{{"type":"ticker",{TIME}}}': None,
}


def test_each_frame_counts_under_its_first_fault(spark):
    rows = [(i, f"file {i}", text) for i, text in enumerate(FAULTS)] + [(99, "file 0", next(iter(FAULTS)))]
    found = frame_quarantine_summary(spark.createDataFrame(rows, "frame_no long, landed_file string, value string")).collect()
    expected = {(f"file {i}", fault, 2 if i == 0 else 1, i) for i, fault in enumerate(FAULTS.values()) if fault}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
