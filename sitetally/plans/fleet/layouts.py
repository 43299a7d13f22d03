"""Column layouts of the fleet exports. Row and column indexes are zero-based."""

from sitetally.operators.sheets import Field, Layout, number, text

STOCK = Layout(
    "stock",
    header_row=9,
    stamp=(3, 3),
    fields=(
        text("warehouse", 1),
        text("article", 4),
        text("item_name", 5),
        text("ledger_group", 8),
        text("item_kind", 9),
        text("measure", 10),
        number("opening_qty", "Quantity", 1),
        number("opening_value", "Value", 1),
        number("received_qty", "Quantity", 2),
        number("received_value", "Value", 2),
        number("issued_qty", "Quantity", 3),
        number("issued_value", "Value", 3),
        number("closing_qty", "Quantity", 4),
        number("closing_value", "Value", 4),
    ),
)

COST_ITEMS = Layout(
    "cost_items",
    header_row=0,
    fields=(text("cost_item", "Item"), text("cost_group", "Group")),
)

SERVICE = Layout(
    "service",
    header_row=7,
    stamp=(1, 2),
    fields=(
        text("vehicle", "Object"),
        text("cost_item", "Item"),
        number("record_count", "Records"),
        number("amount", "Amount"),
        number("net_amount", "Net amount"),
    ),
)


def _ageing_fields(first_column: int) -> tuple[Field, ...]:
    """Return fields for the ten consecutive columns at the end of both debt sheets."""
    names = (
        "debt_share",
        "overdue",
        "overdue_pct",
        "overdue_days",
        "counter_debt",
        "expected",
        "not_due",
        "overdue_1_29",
        "overdue_30_179",
        "overdue_180",
    )
    return tuple(
        number(name, column) for column, name in enumerate(names, first_column)
    )


CLIENT_DEBT = Layout(
    "client_debt",
    header_row=20,
    stamp=(3, 3),
    fields=(text("client", 1), number("debt", 8), *_ageing_fields(11)),
)

SUPPLIER_DEBT = Layout(
    "supplier_debt",
    header_row=21,
    stamp=(3, 3),
    fields=(text("supplier", 1), number("debt", 11), *_ageing_fields(14)),
)

VEHICLE_ORDERS = Layout(
    "vehicle_orders",
    header_row=5,
    stamp=(1, 2),
    fields=(
        text("ownership", 0),
        text("vehicle_type", 3),
        text("vehicle_class", 4),
        text("customer", 6),
        text("requirement", 7),
        text("vehicle", 8),
        text("vehicle_owner", 9),
        text("order_status", 10),
        text("reject_reason", 11),
        text("order_no", 12),
        number("open_count", 13),
        number("assigned_count", 14),
        number("rejected_count", 15),
        number("done_count", 16),
        number("total_count", 17),
    ),
)

OWN_COST = Layout(
    "own_cost",
    header_row=3,
    stamp=(1, 2),
    fields=(
        text("document", "Document"),
        text("counterparty", "Counterparty"),
        text("department", "Department"),
        text("project", "Project"),
        text("vehicle", "Vehicle"),
        number("tariff", "Tariff"),
        text("vehicle_class", "Type.Parent"),
        text("day_text", "Day"),
        number("billed_hours", "Hours"),
        number("amount", "Amount"),
    ),
)

TELEMATICS = Layout(
    "telematics",
    header_row=8,
    stamp=(3, 2),
    fields=(
        text("day_text", 0),
        text("vehicle", 3),
        number("mileage", 6),
        number("moving_hours", 7),
        number("idling_hours", 8),
        number("fuel_level", 9),
        number("fuel_used", 10),
        number("idling_fuel", 11),
    ),
)

TRIPS = Layout(
    "trips",
    header_row=3,
    stamp=(1, 2),
    fields=(
        text("garage_no", "Vehicle.Garage"),
        text("driver", "Driver"),
        text("registrar", "Registrar"),
        text("started_text", "Date", 1),
        text("counterparty", "Counterparty"),
        text("order_no", "Order"),
        text("finished_text", "Finished"),
        text("closed_by_driver", "Closed"),
        text("business_trip", "Travel"),
        text("department", "Department"),
        text("organization", "Organization"),
        text("handed_in_text", "Date", 2),
        number("trip_count", "Count"),
    ),
)

LAYOUTS = (
    STOCK,
    COST_ITEMS,
    SERVICE,
    CLIENT_DEBT,
    SUPPLIER_DEBT,
    VEHICLE_ORDERS,
    OWN_COST,
    TELEMATICS,
    TRIPS,
)
