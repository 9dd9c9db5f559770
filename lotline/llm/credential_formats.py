"""Generate synthetic credentials in well-known formats, so the formats can be learned without real secrets."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from lotline.frames import create_local_df

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64_URL = _BASE62 + "-_"

# Publicly documented token formats. Each part is a literal string or an (alphabet, length) pair.
CREDENTIAL_FORMATS = {
    "aws_session_key": ("ASIA", (_BASE32, 16)),
    "digitalocean_token": ("dop_v1_", (_HEX, 64)),
    "github_oauth_token": ("gho_", (_BASE62, 36)),
    "github_token": ("ghp_", (_BASE62, 36)),
    "gitlab_token": ("glpat-", (_BASE64_URL, 20)),
    "google_api_key": ("AIza", (_BASE64_URL, 35)),
    "huggingface_token": ("hf_", (string.ascii_letters, 34)),
    "npm_token": ("npm_", (_BASE62, 36)),
    "sendgrid_key": ("SG.", (_BASE64_URL, 22), ".", (_BASE64_URL, 43)),
    "shopify_token": ("shpat_", (_HEX, 32)),
    "slack_bot_token": (
        "xoxb-",
        (string.digits, 12),
        "-",
        (string.digits, 13),
        "-",
        (_BASE62, 24),
    ),
    "stripe_key": ("sk_live_", (_BASE62, 24)),
}


def generate_credential(label: str, rng: random.Random) -> str:
    """Generate a random credential in the format identified by ``label``."""
    parts = (
        p if isinstance(p, str) else "".join(rng.choices(p[0], k=p[1]))
        for p in CREDENTIAL_FORMATS[label]
    )
    return "".join(parts)


def generate_synthetic_credentials(
    spark: SparkSession, samples_per_format: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_format`` ``(label, credential)`` rows for each of the :data:`CREDENTIAL_FORMATS`."""
    rng = random.Random(seed)
    rows = [
        (label, generate_credential(label, rng))
        for label in CREDENTIAL_FORMATS
        for _ in range(samples_per_format)
    ]
    return create_local_df(spark, rows, "label string, credential string")
