"""Personal data spans by weak supervision.

Strict patterns for email addresses, IP addresses, card and phone numbers always count. Wider patterns
propose further spans (phone numbers without a country code, identity numbers, bank accounts, keys,
assigned secrets), on which labelers vote: some look at the form, some at word lists, some at the
context. Expectation-maximisation over the votes on the whole corpus estimates how reliable each
labeler is without any hand-made labels, and its verdicts train the classifier that decides about
every proposed span.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import read, ship_with_jobs

ship_with_jobs(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("local_phone", "identity_number", "bank_account", "access_key", "secret")
KINDS = BASE_KINDS + MORE_KINDS
MIN_PROBABILITY = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so the look-behind changes nothing but the speed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_PROPOSALS = {
    "local_phone": re.compile(r"(?<![\w+)(.-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![\w-])"),
    "identity_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "bank_account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    # Before keys, since a secret may hold more than the key-like part of it. The name can be part of a longer one.
    "secret": re.compile(
        r"(?i)(?<!\w)(?=\w++\s{0,3}[:=])(?=\w*?(?<![^\W_])(?:api_?key|token|secret|password|passwd|pwd)(?![^\W_]))"
        r"\w++\s{0,3}[:=]\s{0,3}[\"']?([^\s\"']{8,})"),
    "access_key": re.compile(r"(?<!\w)(?=[A-Za-z_]*[0-9])(?=[0-9_]*[A-Za-z])[A-Za-z0-9_]{16,}+(?!\w)"),
}
# Words that announce personal data, in the languages of the corpus.
ANNOUNCING = frozenset((
    "phone telephone tel mobile fax call whatsapp telefon handy telefono teléfono movil móvil portable téléphone "
    "ssn social security id passport ausweis dni nif iban account konto cuenta compte bank banque banco "
    "key token secret password passwort contraseña motdepasse credential api access").split())
# Words before numbers that are no personal data.
MISLEADING = frozenset("version isbn issn order invoice figure table page section chapter license doi part model".split())
# Prefixes under which key issuers hand out access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AGPA", "AIDA", "AROA", "GHP_", "SK_LIVE", "ghp_", "sk_live")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each strict kind; a match that fails its check is dropped whole."""
    spans = [("email", *span) for span in _emails(text)]
    if _HAS_DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


_HAS_DIGIT = re.compile("[0-9]")


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Further spans that may be personal data."""
    found = []
    if _HAS_DIGIT.search(text) or "=" in text or ":" in text:
        for kind, pattern in _PROPOSALS.items():
            found += [(kind, *m.span(m.lastindex or 0)) for m in pattern.finditer(text)]
    return found


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _scattered(value: str) -> bool:
    """Digits, capitals and small letters take turns, as in random keys and unlike in names made of words."""
    kinds = [c.isdigit() + 2 * c.isupper() for c in value if c != "_"]
    return 5 * sum(a != b for a, b in zip(kinds, kinds[1:])) >= len(kinds)


def _form(kind: str, value: str, before: str, after: str) -> int:
    """The value obeys the rules of its kind."""
    digits = _NOT_DIGIT.sub("", value)
    if kind == "local_phone":
        return 1 if digits[0] not in "01" and digits[3] not in "01" or digits[3:6] == "555" else -1
    if kind == "identity_number":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    if kind == "bank_account":
        return 1 if _iban(value) else -1
    if kind == "access_key" and not value.isupper() and not _scattered(value):
        return -1
    return 1 if len(set(value)) >= 8 else -1


_FIRST_WORD = re.compile("[A-Za-z][a-z]{3}")


def _known(kind: str, value: str, before: str, after: str) -> int:
    """The value starts as known issuers' values do, or with a word as names do."""
    if kind == "access_key":
        return 1 if value.startswith(KEY_PREFIXES) else -1 if _FIRST_WORD.match(value) else 0
    return 1 if kind == "secret" and any(c.isdigit() for c in value) and any(c.isalpha() for c in value) else 0


def _announced(kind: str, value: str, before: str, after: str) -> int:
    """A word shortly before announces or rules out personal data."""
    words = [part for w in before.split()[-3:] for part in w.strip(".:,;=()\"'").lower().split("_")]
    return -1 if any(w in MISLEADING for w in words) else 1 if any(w in ANNOUNCING for w in words) else 0


def _surroundings(kind: str, value: str, before: str, after: str) -> int:
    """Numbers close by speak for a table or formula, plain words for a sentence."""
    near = before[-12:] + after[:12]
    return -1 if sum(c.isdigit() for c in near) > 4 or any(c in "{}<>=*/" for c in after[:3]) else 1


_WORD = re.compile("[a-z]{7}")


def _variety(kind: str, value: str, before: str, after: str) -> int:
    """Placeholders repeat few characters, and names of things hold whole words."""
    if kind == "access_key" and _WORD.search(value):
        return -1
    return -1 if len(set(value)) < 5 or value.lower().startswith(("xxx", "your", "example", "changeme")) else 1


LABELERS: tuple[Callable[[str, str, str, str], int], ...] = (_form, _known, _announced, _surroundings, _variety)


def votes(text: str, kind: str, start: int, end: int) -> list[int]:
    """1 (personal), -1 (not) or 0 (no opinion) from each labeler."""
    around = text[max(0, start - 60):start], text[end:end + 30]
    return [labeler(kind, text[start:end], *around) for labeler in LABELERS]


def _features(kinds: list[str], cast: np.ndarray) -> np.ndarray:
    one_hot = np.array([[k == m for m in MORE_KINDS] for k in kinds], float).reshape(-1, len(MORE_KINDS))
    return np.hstack([one_hot, cast == 1, cast == -1]).astype(float)


def reliabilities(cast: np.ndarray, spans: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior that the spans of each case are personal and the table P(vote | class) of each labeler.

    A case is one combination of votes, cast on so many ``spans``. Starts from the majority and
    alternates between weighing labelers by their agreement with the current posterior and weighing
    cases by the labelers. Pseudo-counts, which trust a vote three to one, keep labelers with few
    votes near their start.
    """
    prior = np.array([[[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]]] * cast.shape[1])
    seen = np.stack([cast == vote for vote in (-1, 0, 1)], 2).astype(float)
    personal = 1 / (1 + np.exp(-cast.sum(1).astype(float)))
    table = prior / prior.sum(2, keepdims=True)
    for _ in range(rounds):
        both = np.stack([1 - personal, personal]) * spans
        table = prior * 4 + np.einsum("cn,nlv->lcv", both, seen)
        table /= table.sum(2, keepdims=True)
        share = (both[1].sum() + 2) / (spans.sum() + 4)
        score = np.einsum("nlv,lcv->nc", seen, np.log(table)) + np.log([1 - share, share])
        personal = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return personal, table


def fit_span_model(kinds: list[str], cast: np.ndarray, spans: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic weights over kind and votes, trained on the estimated posteriors of all ``spans``."""
    x = _features(kinds, cast)
    # Without any proposals the prior alone decides: the labelers' votes, weighed equally.
    start = np.concatenate([np.zeros(len(MORE_KINDS)), np.ones(len(LABELERS)), -np.ones(len(LABELERS))])
    if not len(x):
        return start
    target, weights = reliabilities(cast, spans)[0], start.copy()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ weights)) - target
        weights -= 2.0 * (x.T @ (error * spans) / spans.sum() + 1e-3 * (weights - start))
    return weights


def _cast_votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cases = Counter((kind, *votes(text, kind, start, end)) for text in frame["text"]
                        for kind, start, end in proposals(text))
        yield pd.DataFrame([(kind, cast, n) for (kind, *cast), n in cases.items()], columns=["kind", "votes", "spans"])


def train(documents: DataFrame) -> np.ndarray:
    """Span model from the votes on every proposed span of all documents.

    What reaches the driver is one count per kind and combination of votes: at most 1,215 rows,
    however large the corpus is.
    """
    counted = documents.select("text").where("text is not null").mapInPandas(
        _cast_votes, "kind string, votes array<int>, spans long")
    cases = sorted(counted.groupBy("kind", "votes").agg(F.sum("spans").alias("spans")).collect())
    cast = np.array([case["votes"] for case in cases], int).reshape(-1, len(LABELERS))
    return fit_span_model([case["kind"] for case in cases], cast, np.array([case["spans"] for case in cases], float))


def find(text: str, weights: np.ndarray) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Strict spans, and the further ones that the model accepts and no strict span overlaps."""
    base, more, further = base_spans(text), [], proposals(text)
    taken = bytearray(len(text) if further else 0)
    for _, start, end in base if further else []:
        taken[start:end] = b"\1" * (end - start)
    for kind, start, end in further:
        if 1 not in taken[start:end]:
            score = _features([kind], np.array([votes(text, kind, start, end)])) @ weights
            if 1 / (1 + np.exp(-score[0])) >= MIN_PROBABILITY:
                more.append((kind, start, end))
                taken[start:end] = b"\1" * (end - start)
    return base, more


def _joined(spans: list[tuple[str, int, int]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Personal data spans of every whole text: one row per document.

    Counts per strict kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (digest of
    the strict spans) and ``spans`` (all spans as kind:start:end in code points, by start). NULL and
    empty texts have none.
    """
    weights = train(documents) if weights is None else weights

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text in frame["text"]:
                base, more = find(text or "", weights)
                kinds = [kind for kind, _, _ in base]
                out.append((*(kinds.count(kind) for kind in BASE_KINDS),
                            hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + more)))
            found = pd.DataFrame(out, columns=[*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])
            yield pd.concat([frame["doc_id"].reset_index(drop=True), found], axis=1)

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return documents.select("doc_id", "text").mapInPandas(
        rows, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by tags; texts without any stay as they are."""
    weights = train(documents)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else mask(text, sum(find(text, weights), [])))

    return documents.withColumn("text", masked("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of all documents."""
    return find_personal_data(read(spark, data_dir, "documents"))
