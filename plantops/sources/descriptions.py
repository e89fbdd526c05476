"""What the stored tables and their columns hold, as the catalog tells analysts.

A column means the same wherever it stands, so one text serves all tables;
``SPECIAL_COLUMNS`` has the exceptions.
"""

from __future__ import annotations

TABLES = {
    "silver_dim_plant": "Plant master: one row per plant id, as delivered.",
    "silver_dim_work_center": "Work center master: the lines and assets of each plant.",
    "silver_dim_product": "Product master with product family and program type.",
    "silver_dim_customer": "Customer master with the vehicle program each customer buys for.",
    "silver_dim_supplier": "Supplier master with the supplier's region.",
    "silver_dim_carrier": "Carrier master: who transports the shipments.",
    "silver_dim_date": "Calendar: one row per day with ISO week and Monday-based weekday.",
    "silver_machine_events": "Machine state intervals: current version per event id, dated rows only.",
    "silver_production_orders": "Production orders: current version per order id, dated rows only.",
    "silver_shipments": "Shipments: current version per shipment id, dated rows only.",
    "silver_material_availability": "Material receipts against advance-ship notices, current versions.",
    "silver_planner_forecasts": "Demand and capacity plan rows, current versions.",
    "silver_plant_pnl": "Row-level plant P&L, current versions; margin_pct as supplied.",
    "gold_plant_oee": "Daily OEE (availability) per plant, work center, product and date.",
    "gold_on_time_delivery": "Daily on-time delivery per plant, customer, product family and date.",
    "gold_plant_margin": "Daily revenue, cost and mean row margin per plant, product, customer and date.",
    "gold_inventory_lead_time": "Daily receipts, mean lead time and availability share per plant and supplier.",
    "gold_capacity_utilization": "Daily demand, capacity, planned hours and utilization per plant and product.",
    "ml_delivery_risk_predictions": "Late-delivery probability of every shipment, as last scored.",
    "alerts_kpi_breaches": "KPIs with groups beyond their threshold in the last 30 days; empty when all is well.",
}

COLUMNS = {
    "plant_id": "Plant, as delivered by the feed.",
    "plant_name": "Name of the plant.",
    "region": "Sales region of the plant.",
    "country": "Country of the plant.",
    "work_center_id": "Work center within the plant.",
    "line_name": "Production line of the work center.",
    "asset_type": "Kind of machine at the work center.",
    "product_id": "Product made, ordered or shipped.",
    "product_name": "Name of the product.",
    "product_family": "Family the product belongs to.",
    "program_type": "Program type of the product: EV, ADAS or Other.",
    "customer_id": "Customer who ordered.",
    "customer_name": "Name of the customer.",
    "program_name": "Vehicle program of the customer.",
    "supplier_id": "Supplier of the material.",
    "supplier_name": "Name of the supplier.",
    "carrier_id": "Carrier of the shipment.",
    "carrier_name": "Name of the carrier.",
    "date": "Business day of the row.",
    "year": "Calendar year.",
    "quarter": "Calendar quarter (1-4).",
    "month": "Calendar month (1-12).",
    "week": "ISO-8601 week number (1-53).",
    "day_of_week": "1 for Monday to 7 for Sunday.",
    "is_weekend": "1 on Saturday and Sunday, else 0.",
    "event_id": "Id of the machine event.",
    "event_ts": "Start of the machine state, in UTC.",
    "state": "Machine state as reported; only exactly 'down' counts as downtime.",
    "duration_min": "Minutes the state lasted.",
    "throughput_qty": "Pieces produced.",
    "order_id": "Id of the production order.",
    "order_qty": "Pieces ordered.",
    "planned_qty": "Pieces planned for production.",
    "status": "Progress of the order, as reported.",
    "shipment_id": "Id of the shipment.",
    "promised_date": "Day by which delivery was promised.",
    "delivered_date": "Day of delivery; null while in transit.",
    "qty": "Pieces shipped.",
    "transit_days": "Days in transit by the carrier's count.",
    "on_time": "Carrier's on-time flag (1/0); the late-delivery label.",
    "record_id": "Id of the record in its feed.",
    "asn_qty": "Pieces announced by advance-ship notice.",
    "received_qty": "Pieces received.",
    "lead_time_days": "Days from order to receipt.",
    "available": "1 if the material was there when needed, else 0.",
    "forecast_id": "Id of the plan row.",
    "demand_qty": "Pieces the planners expect to be ordered.",
    "capacity_hrs": "Machine hours available.",
    "planned_hrs": "Machine hours planned.",
    "revenue": "Revenue; negative for credit notes.",
    "cost": "Cost of what was sold.",
    "margin_pct": "Margin in percent of revenue, as supplied.",
    "_ingested_at": "When the row's load arrived, in UTC.",
    "_source_batch_id": "Load that delivered the row.",
    "total_min": "Minutes in all machine states.",
    "downtime_events": "Number of down events.",
    "downtime_min": "Minutes in state 'down'.",
    "event_count": "Number of machine events.",
    "availability_pct": "Share of time not down, in percent.",
    "oee_pct": "100 - 100 * downtime / max(total minutes, 1), clamped to 0..100.",
    "total_shipments": "Number of shipments.",
    "on_time_count": "Shipments flagged on time.",
    "on_time_pct": "Shipments on time, in percent.",
    "avg_lead_time_days": "Mean days from order to receipt.",
    "utilization_pct": "Planned hours in percent of capacity; 0 without capacity.",
    "prediction": "1 if the shipment is likely late (probability of 0.5 or more), else 0.",
    "probability": "Probability that the shipment is late.",
    "model_version": "Version of the model that scored the shipment.",
    "scored_at": "When the shipment was scored, in UTC.",
    "kpi": "KPI in breach: margin, on_time_delivery or oee.",
    "threshold": "Value below which a group is in breach.",
    "breach_count": "Number of groups in breach.",
    "action_link": "Where to follow up on the breaches.",
}

SPECIAL_COLUMNS = {
    ("silver_dim_supplier", "region"): "Region of the supplier.",
    ("gold_plant_margin", "margin_pct"): "Plain mean of the rows' margins, not a ratio of sums.",
    ("gold_inventory_lead_time", "availability_pct"): "Share of available receipts on a 0-1 scale.",
}


def column_text(table: str, column: str) -> str | None:
    """The description of a column of a published table; null for internal tables."""
    return SPECIAL_COLUMNS.get((table, column), COLUMNS.get(column)) if table in TABLES else None
