import pytest
from py4j.protocol import Py4JJavaError

from starloom.model.source import CUSTOMERS, STORE_ORDERS, WEB_ORDERS
from starloom.plans.ingest import (
    append_delivery,
    read_delivered_records,
    get_delivery_quarantine,
    upsert_delivery,
)
from starloom.sources.csv_files import write_csv
from tests.awkward_tables import RARE_TIMES, TEXTS
from tests.shop import DAY_1, DAY_2, collect_row_counts, create_source_df, values

HEADER = "order_id,customer_id,order_date,total_amount,extract_date"


def test_csv_round_trip_preserves_strings(spark, warehouse, scratch):
    texts = [*TEXTS, None, '"', '""', "a\\", "\r", "#", "\0", "x" * 30_000]
    rows = [
        {"customer_id": customer_id, "address": text, "postal_code": text}
        for customer_id, text in enumerate(texts)
    ]
    customers = create_source_df(spark, "customers", rows)
    path = scratch.new_path()
    write_csv(customers, path)
    upsert_delivery(warehouse, CUSTOMERS, path)
    assert collect_row_counts(warehouse.read(CUSTOMERS)) == collect_row_counts(
        customers
    )


def test_csv_round_trip_preserves_timestamps(spark, warehouse, scratch):
    timestamps = [
        *RARE_TIMES,
        "2023-01-01 23:59:59.999999",
        "2023-01-01 00:00:00.000001",
    ]
    rows = [
        {"order_id": n, "order_date": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    orders = create_source_df(spark, "store_orders", rows)
    path = scratch.new_path()
    write_csv(orders, path)
    append_delivery(warehouse, STORE_ORDERS, path)
    assert collect_row_counts(warehouse.read(STORE_ORDERS)) == collect_row_counts(
        orders
    )


def test_invalid_records_are_quarantined_once_with_raw_text(warehouse, tmp_path):
    # The malformed records are synthetic test data.
    records = [
        "1,,2023-01-01,5.00,2023-01-02",
        "2,7,soon,5.00,2023-01-02",
        "3,7",
        "4,7,,5.00,",
    ]
    (tmp_path / "orders.csv").write_text("\n".join([HEADER, *records, ""]))
    for _ in range(2):
        append_delivery(warehouse, WEB_ORDERS, str(tmp_path / "orders.csv"))
    assert values(warehouse.read(WEB_ORDERS), "order_id", "customer_id") == [(1, None)]
    assert values(warehouse.read(get_delivery_quarantine(WEB_ORDERS))) == [
        (2, records[1], "unreadable"),
        (3, records[2], "unreadable"),
        (4, records[3], "extract_date"),
    ]
    result = values(
        read_delivered_records(warehouse, WEB_ORDERS), "accepted", "total_amount"
    )
    assert result == [(False, None)] * 3 + [(True, "5.00")]


def test_file_with_mismatched_header_is_rejected(warehouse, tmp_path):
    swapped_header = HEADER.replace("order_id,customer_id", "customer_id,order_id")
    (tmp_path / "orders.csv").write_text(
        f"{swapped_header}\n7,1,2023-01-01,5.00,2023-01-02\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        append_delivery(warehouse, WEB_ORDERS, str(tmp_path / "orders.csv"))


def test_upsert_keeps_latest_record_regardless_of_delivery_order(
    spark, warehouse, scratch
):
    paths = {day: scratch.new_path() for day in (DAY_1, DAY_2)}
    for day, path in paths.items():
        write_csv(
            create_source_df(
                spark, "customers", [{"city": str(day), "extract_date": day}]
            ),
            path,
        )
    for day in (DAY_2, DAY_2, DAY_1):
        upsert_delivery(warehouse, CUSTOMERS, paths[day])
    assert values(warehouse.read(CUSTOMERS), "city") == [(str(DAY_2),)]
