"""Payload cases: what a message turns into, whatever its key or shape."""

from quaywatch.operators import boards
from tests.builders import T0, board, log_frame, train


def entries(spark, values, keys=None):
    return boards.board_entries(log_frame(spark, values, keys)).collect()


def test_empty_or_missing_train_list_gives_no_rows(spark):
    docs = [board("arrival", T0, "ST1", []), {"timestamp": str(T0), "stationinfo": {"id": "ST1"}}]
    assert entries(spark, docs) == []


def test_corrupt_values_are_quarantined_with_reasons(spark):
    values = ["{oops", "null", "5", None, "<html>error</html>", '{"timestamp": "1"', "",
              board("arrival", T0, "ST1", [])]
    got = {r.offset: r.reason for r in boards.corrupt_records(log_frame(spark, values)).collect()}
    assert got == {0: "not_json", 1: "not_object", 2: "not_object", 3: "null_value", 4: "not_json",
                   5: "not_json", 6: "not_json"}
    assert entries(spark, values) == []


def test_object_where_array_belongs_gives_no_rows_and_is_not_corrupt(spark):
    doc = {"timestamp": str(T0), "stationinfo": {"id": "ST1"}, "arrivals": {"arrival": {"vehicle": "IC1"}}}
    assert entries(spark, [doc]) == []
    assert boards.corrupt_records(log_frame(spark, [doc])).count() == 0


def test_direction_comes_from_payload_not_key(spark):
    both = board("arrival", T0, "ST1", [train("IC1", "3")])
    both["departures"] = {"departure": [train("IC2", "4")]}
    dep = board("departure", T0, "ST1", [train("IC3", "5")])
    rows = entries(spark, [both, dep], keys=["arrival", "arrival"])
    assert sorted((r.offset, r.direction, r.vehicle) for r in rows) == [
        (0, "arrival", "IC1"), (0, "departure", "IC2"), (1, "departure", "IC3")]


def test_case_sensitive_keys_and_undeclared_fields(spark):
    doc = board("arrival", T0, "ST1", [train("IC1", "3")], alerts={"alert": [{"header": "x"}]})
    doc["stationinfo"] = {"locationx": "4.15", "locationY": "50.15", "id": "ST1", "name": "S"}
    r = entries(spark, [doc])[0]
    assert r.station_x is None and r.station_y == "50.15" and r.vehicle == "IC1"


def test_delay_forms(spark):
    raw = [60, " 60 ", "60.9", "-60", "n/a", "", "1e3", "2147483648", None]
    trains = [dict(train(f"IC{i}", "1"), delay=d) for i, d in enumerate(raw)]
    rows = sorted(entries(spark, [board("arrival", T0, "ST1", trains)]), key=lambda r: r.pos)
    assert [r.delay for r in rows] == [60, 60, 60, -60, None, None, None, None, None]
    assert rows[0].delay_text == "60"


def test_null_elements_are_rows_and_positions_count_from_zero(spark):
    rows = entries(spark, [board("arrival", T0, "ST1", [train("IC1", "1"), None, train("IC3", "2")])])
    assert sorted((r.pos, r.vehicle) for r in rows) == [(0, "IC1"), (1, None), (2, "IC3")]


def test_invalid_utf8_is_replaced_in_texts_but_no_document(spark):
    log = log_frame(spark, [b'{"timestamp": "1", "stationinfo": {"name": "St\xff"}}'])
    text = boards.decode_log(log).first().value_text
    assert text.endswith('"St�"}}')
    assert boards.board_headers(log).count() == 0
    quarantined = boards.corrupt_records(log).first()
    assert (quarantined.reason, quarantined.raw) == ("not_json", text)


def test_headers_count_trains(spark):
    doc = board("departure", T0, "ST1", [train("IC1", "1"), train("IC2", "1")])
    h = boards.board_headers(log_frame(spark, [doc])).first()
    assert (h.n_arrivals, h.n_departures, h.poll_epoch) == (None, 2, T0)


def test_a_document_is_one_json_object_in_valid_utf8(spark):
    # Deliberately broken values, made up for the test.
    good = '{"timestamp": "1"}'
    values = [good, f"  {good}\n", f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}] }}", f'{good},"x":{{}}', "[1]", "5", "null", "{}", "",
              b'{"timestamp": "\xff"}', '{"stationinfo": 5}', good[:-1]]
    found = {r.offset: r.reason for r in boards.corrupt_records(log_frame(spark, values)).collect()}
    assert found == {**dict.fromkeys((2, 3, 4, 5, 6, 11, 12, 14), "not_json"), **dict.fromkeys((7, 8, 9), "not_object")}
