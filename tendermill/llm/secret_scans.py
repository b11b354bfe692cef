"""Detect and redact credentials by their format and by the variable names they are assigned to.

Three regexes match secrets with a recognisable format. In addition, assignments are parsed into name-literal pairs,
constants are propagated through variables and concatenations, and each literal is scored by the most sensitive name
it flows into. This detects both literals in ``a = "Zx81k"; b = a + "Qp77w"; db_pass = b``. No shuffle is needed, and
a vectorised prefilter skips the scan for most prose.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.assignments import Binding, parse_bindings
from tendermill.llm.columns import map_texts, named, sanitize_text

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LITERAL = "literal"

# Weights for how strongly a name, normalised to snake_case, indicates a secret. The first matching pattern is used.
_NAME_WEIGHTS = (
    (
        r"public|_(id|name|file|path|dir|url|uri|len|length|size|count|type|field|label|prompt|header|hint|ttl)s?$",
        0.0,
    ),
    (
        r"(primary|foreign|sort|partition|cache|hot|row|group)_?keys?|(bos|eos|pad|unk|sep|mask|next)_token|tokeniz",
        0.0,
    ),
    (
        r"passw(or)?d|passphrase|secret(?!ar)|token|credential|(api|access|private|signing|encryption|auth)_?key",
        1.0,
    ),
    (
        r"(^|_)(pass|pwd|pw|pat|bearer|jwt|authorization|contrasena|clave|passwort)($|_)",
        0.9,
    ),
    (r"(^|_)(key|auth|salt|signature|cookie|session|dsn)$", 0.6),
)
_PLACEHOLDER = re.compile(
    r"(?i)(?:change_?me|placeholder|redacted|example|password|undefined|(?:your|my)[_ -].*|[x*.#_-]+"
    r"|<.*>|\[.*\]|\$?\{.*\}|\$[a-z_]+|%.*%|(?:https?://|\.{0,2}/|(?:os|self|this|process|settings|config)\.)\S*)"
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[a-z]", r"(?s).[A-Z]", r"[0-9]", r"[^\w\s.,'-]"))
)
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{16}"
_COMPILED_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, name: string, score: double, match_start: long>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)

Finding = tuple[str, int, int, str | None, float, int]


def _name_weight(name: str) -> float:
    normalized_name = (
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[\W_]+", "_", name).lower().strip("_0123456789")
    )
    return next(
        (
            weight
            for pattern, weight in _NAME_WEIGHTS
            if re.search(pattern, normalized_name)
        ),
        0.0,
    )


def _value_weight(length: int, n_classes: int, quoted: bool) -> float:
    """Score how likely a value is to be a secret from its length, number of character classes and quoting."""
    if length < 6:
        return 0.0
    if n_classes >= 2:
        return 1.0 if length >= 16 else 0.8
    return 0.6 if quoted and length >= 8 else 0.3


def _find_assigned_secrets(text: str, min_score: float) -> list[Finding]:
    """Find secrets by propagating value features forward through the bindings, then scores back to the literals."""
    bindings = parse_bindings(text)
    features: dict[Binding, tuple[int, set, bool]] = {}
    best_scores: dict[Binding, tuple[float, str]] = {}
    for binding in bindings:
        binding.literals = [
            span for span in binding.literals if not _PLACEHOLDER.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in binding.literals)
        length, quoted = len(literal_text), binding.quoted
        classes = {
            char_class
            for char_class in _CHARACTER_CLASSES
            if char_class.search(literal_text)
        }
        for operand_length, operand_classes, operand_quoted in map(
            features.get, binding.operands
        ):
            length = min(length + operand_length, len(text))
            classes = classes | operand_classes
            quoted = quoted | operand_quoted
        features[binding] = length, classes, quoted
        best_scores[binding] = (
            _name_weight(binding.name) * _value_weight(length, len(classes), quoted),
            binding.name,
        )

    findings: dict[tuple[int, int], Finding] = {}
    for binding in reversed(bindings):
        score, name = best_scores[binding]
        best_scores.update(
            {
                operand: max(best_scores[operand], (score, name))
                for operand in binding.operands
            }
        )
        if score >= min_score:
            findings.update(
                {
                    span: (LITERAL, *span, name, score, span[0])
                    for span in binding.literals
                }
            )
    return sorted(findings.values())


def _scan_text(text: str, min_score: float) -> list[Finding]:
    findings: list[Finding] = [
        (kind, *match.span(pattern.groups), None, 1.0, match.start())
        for kind, (pattern, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    return sorted(
        findings + _find_assigned_secrets(text, min_score),
        key=lambda finding: finding[1],
    )


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return dict(
        zip(candidate_indices.tolist(), texts.take(candidate_indices).to_pylist())
    )


def _scan_batch(min_score: float, texts: pa.Array) -> pa.Array:
    findings_by_row = {
        row: _scan_text(text, min_score)
        for row, text in _prefilter_texts(texts).items()
    }
    return pa.array(
        [findings_by_row.get(row, []) for row in range(len(texts))],
        pa.list_(_FINDING_ARROW_TYPE),
    )


def _redact_batch(min_score: float, mask: str, texts: pa.Array) -> pa.Array:
    """Return each redacted text, or null if it has no findings. Overlapping findings share one mask."""
    redacted: list[str | None] = [None] * len(texts)
    for row, text in _prefilter_texts(texts).items():
        unmasked_parts, position = [], 0
        for _, start, end, *_ in _scan_text(text, min_score):
            if start > position or not unmasked_parts:
                unmasked_parts.append(text[position:start])
            position = max(position, end)
        if unmasked_parts:
            redacted[row] = mask.join([*unmasked_parts, text[position:]])
    return pa.array(redacted, pa.string())


def find_secrets(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a ``findings`` array of structs with ``kind``, ``start``, ``end``, ``name``, ``score``, ``match_start``.

    Offsets are in code points of the full text, end exclusive, and cover the secret without its name or quotes.
    ``match_start`` is the start of the full match: the keyword for an ``assign``, and ``start`` otherwise.
    Each kind in ``PATTERNS`` is matched independently, giving leftmost non-overlapping matches with a score of 1.
    A ``literal`` is a constant that flows into the sensitive ``name`` and scores at least ``min_score``. Findings of
    different kinds may overlap. They are sorted by start, then by kind in ``PATTERNS`` order with ``literal`` last.

    Null or empty text has no findings. Rows are scanned independently, including duplicates, and any existing
    ``findings`` column is overwritten.
    """
    return docs.withColumn(
        "findings",
        map_texts(
            lambda: partial(_scan_batch, min_score),
            _FINDINGS_SCHEMA,
            sanitize_text(text),
        ),
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", min_score: float = 0.5, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret that ``find_secrets`` detects in the text column with ``mask``. Nulls are preserved."""
    redacted = map_texts(
        lambda: partial(_redact_batch, min_score, mask), "string", sanitize_text(text)
    )
    return docs.withColumn(text, F.coalesce(redacted, named(text)))
