"""Domain constants shared by the cleaning, modelling and reporting code."""

from __future__ import annotations

from dataclasses import dataclass

# The twelve columns every raw extract must carry, in the first extract's order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "AnoMes",
    "PAG_PFPJ",
    "REC_PFPJ",
    "PAG_REGIAO",
    "REC_REGIAO",
    "PAG_IDADE",
    "REC_IDADE",
    "FORMAINICIACAO",
    "NATUREZA",
    "FINALIDADE",
    "VALOR",
    "QUANTIDADE",
)

# Free-text note column that only some extracts deliver; landed, never used downstream.
NOTE_COLUMN = "OBSERVACAO"

# Columns of the cleaned table, in table order.
SILVER_COLUMNS: tuple[str, ...] = (
    "period",
    "payer_type",
    "receiver_type",
    "payer_region",
    "receiver_region",
    "payer_age_raw",
    "receiver_age_raw",
    "payer_age_group",
    "receiver_age_group",
    "channel",
    "nature",
    "purpose",
    "amount",
    "txn_count",
)

# Sentinel for a missing category value (regions, channel, nature, purpose, keys).
NOT_INFORMED = "NOT INFORMED"

# Band given to an age label that no rule matches, or to a null label.
AGE_NOT_INFORMED = "Not informed"

# Administrative phrases, after trimming and upper-casing, and their English sentinels.
ADMIN_LABELS: dict[str, str] = {
    "NÃO INFORMADO": "NOT INFORMED",
    "NAO INFORMADO": "NOT INFORMED",
    "NÃO DISPONÍVEL": "NOT AVAILABLE",
    "NAO DISPONIVEL": "NOT AVAILABLE",
    "NÃO SE APLICA": "NOT APPLICABLE",
    "NAO SE APLICA": "NOT APPLICABLE",
}

# The seven allowed age bands; the dashes are U+2013.
AGE_BANDS: tuple[str, ...] = ("<20", "20–29", "30–39", "40–49", "50–59", "60+", "Not informed")

# Role labels hashed into the region keys of the star.
ROLE_PAYER = "Pagador"
ROLE_RECEIVER = "Recebedor"

# Role labels used by the payer/receiver comparison report.
REPORT_ROLE_PAYER = "Payer"
REPORT_ROLE_RECEIVER = "Receiver"

# Rule sets of the age-band rule table.
RULES_AS_CODED = "as_coded"
RULES_AS_DOCUMENTED = "as_documented"

# Tolerance of the share-sum check.
SHARE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Scope:
    """Analytical months, compared as text, and the snapshot month."""

    first: str = "202301"
    last: str = "202412"
    snapshot: str = "202412"


DEFAULT_SCOPE = Scope()
