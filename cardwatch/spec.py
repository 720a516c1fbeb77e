"""Column layout shared by every job.

The model sees 29 features in a fixed order: V1..V28, then Amount.  Time is
carried along but never used as a feature.  Class is the label (1 = fraud).
"""

from __future__ import annotations

V_COLUMNS: tuple[str, ...] = tuple(f"V{i}" for i in range(1, 29))

# Model features, in vector order (index 0..28).
FEATURES: tuple[str, ...] = V_COLUMNS + ("Amount",)

# Fields of one JSON transaction payload, in the order they are parsed.
PAYLOAD_FIELDS: tuple[str, ...] = ("Time",) + V_COLUMNS + ("Amount",)

LABEL = "Class"

# Columns a labelled training table must have, in the order missing names are
# reported: the features, then the label, then Time.
REQUIRED_COLUMNS: tuple[str, ...] = FEATURES + (LABEL, "Time")

# Columns checked for null / NaN before training (the required columns).
TRAINING_COLUMNS: tuple[str, ...] = ("Time",) + FEATURES + (LABEL,)

# Kafka envelope columns of a message log.
ENVELOPE: tuple[str, ...] = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# Identity of one message in the log.
MESSAGE_KEY: tuple[str, ...] = ("topic", "partition", "offset")
