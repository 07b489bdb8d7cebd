"""Schemas, column lists and key metrics for the training run tables."""

# Run column names and types, in CSV column order.
RUN_TYPES = {
    "run_id": "string",
    "run_timestamp": "string",
    "model_name": "string",
    "framework": "string",
    "dataset_size": "int",
    "training_hours": "double",
    "gpu_memory_gb": "int",
    "accuracy": "double",
    "loss": "double",
    "num_epochs": "int",
    "learning_rate": "double",
    "batch_size": "int",
    "cost_usd": "double",
}
RUN_COLUMNS = tuple(RUN_TYPES)
NUMERIC_COLUMNS = tuple(name for name, dtype in RUN_TYPES.items() if dtype != "string")
CSV_HEADER = tuple(
    "timestamp" if name == "run_timestamp" else name for name in RUN_COLUMNS
)

RUNS_TABLE = "ml_training_runs"

KEY_METRICS = ("cost_usd", "accuracy", "training_hours", "dataset_size")

RUN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RUN_TYPES.items())
CSV_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in zip(CSV_HEADER, RUN_TYPES.values())
)
CORRECTION_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, change_kind string, {RUN_SCHEMA}"
)
EVALUATION_SCHEMA = (
    "eval_id bigint, model_name string, run_id string, environment string, "
    "evaluated_at timestamp_ntz, received_at timestamp_ntz, "
    "metrics struct<accuracy: double, loss: double, latency_ms: double>, tag_list array<string>"
)
