"""The flow table's schema: 78 capture features in canonical order.

Capture CSVs name their columns with the headers below; inside Spark we use
the snake_case form of each header (lower case, runs of other characters
turned into one underscore), because dotted or slashed names break
``VectorAssembler`` and SQL.  The canonical order matters: the correlation
filter walks features in this order.
"""

from __future__ import annotations

import re

# The 78 capture CSV feature headers, in canonical order.  The raw files
# repeat "Fwd Header Length"; the second occurrence is "Fwd Header Length.1".
FEATURE_HEADERS: tuple[str, ...] = (
    "Destination Port", "Flow Duration", "Total Fwd Packets", "Total Backward Packets",
    "Total Length of Fwd Packets", "Total Length of Bwd Packets",
    "Fwd Packet Length Max", "Fwd Packet Length Min", "Fwd Packet Length Mean", "Fwd Packet Length Std",
    "Bwd Packet Length Max", "Bwd Packet Length Min", "Bwd Packet Length Mean", "Bwd Packet Length Std",
    "Flow Bytes/s", "Flow Packets/s",
    "Flow IAT Mean", "Flow IAT Std", "Flow IAT Max", "Flow IAT Min",
    "Fwd IAT Total", "Fwd IAT Mean", "Fwd IAT Std", "Fwd IAT Max", "Fwd IAT Min",
    "Bwd IAT Total", "Bwd IAT Mean", "Bwd IAT Std", "Bwd IAT Max", "Bwd IAT Min",
    "Fwd PSH Flags", "Bwd PSH Flags", "Fwd URG Flags", "Bwd URG Flags",
    "Fwd Header Length", "Bwd Header Length",
    "Fwd Packets/s", "Bwd Packets/s",
    "Min Packet Length", "Max Packet Length", "Packet Length Mean", "Packet Length Std",
    "Packet Length Variance",
    "FIN Flag Count", "SYN Flag Count", "RST Flag Count", "PSH Flag Count",
    "ACK Flag Count", "URG Flag Count", "CWE Flag Count", "ECE Flag Count",
    "Down/Up Ratio", "Average Packet Size", "Avg Fwd Segment Size", "Avg Bwd Segment Size",
    "Fwd Header Length.1",
    "Fwd Avg Bytes/Bulk", "Fwd Avg Packets/Bulk", "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk", "Bwd Avg Packets/Bulk", "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets", "Subflow Fwd Bytes", "Subflow Bwd Packets", "Subflow Bwd Bytes",
    "Init_Win_bytes_forward", "Init_Win_bytes_backward",
    "act_data_pkt_fwd", "min_seg_size_forward",
    "Active Mean", "Active Std", "Active Max", "Active Min",
    "Idle Mean", "Idle Std", "Idle Max", "Idle Min",
)

LABEL_HEADER = "Label"
REPEATED_HEADER = "Fwd Header Length"


def snake_case(header: str) -> str:
    """Column name used inside Spark for a capture header."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


FEATURES: tuple[str, ...] = tuple(snake_case(h) for h in FEATURE_HEADERS)
HEADER_TO_FEATURE: dict[str, str] = dict(zip(FEATURE_HEADERS, FEATURES))

# Columns shown beside each alert, copied as captured (never cleaned).
CONTEXT_COLUMNS: tuple[str, ...] = (
    "destination_port", "flow_duration", "total_fwd_packets",
    "syn_flag_count", "fin_flag_count", "rst_flag_count",
)

BENIGN = "Benign"
MALICIOUS = "Malicious"
THRESHOLD = 0.5
BASELINE_MALICIOUS_PCT = 17.0
ALERT_CAP = 10_000
ROC_MAX_POINTS = 120

assert len(FEATURES) == 78 and len(set(FEATURES)) == 78


def normalize_headers(headers: list[str]) -> list[str]:
    """Trim header names; a second ``Fwd Header Length`` becomes ``.1``."""
    out: list[str] = []
    seen_repeated = False
    for h in headers:
        name = h.strip()
        if name == REPEATED_HEADER:
            if seen_repeated:
                name = REPEATED_HEADER + ".1"
            seen_repeated = True
        out.append(name)
    return out


def missing_features(columns: list[str], expected: tuple[str, ...] = FEATURES) -> list[str]:
    """Expected columns absent from ``columns``, in canonical order."""
    present = set(columns)
    return [c for c in expected if c not in present]


def validate_features(columns: list[str], expected: tuple[str, ...] = FEATURES) -> None:
    """Fail before any Spark action when a feature column is absent."""
    missing = missing_features(columns, expected)
    if missing:
        raise ValueError(f"missing {len(missing)} feature column(s): {missing}")
