"""Personal data replaced by pseudonyms of the same form.

Numbers and dates that pass their own checks are permuted within their form by a keyed Feistel
network: a card number becomes another valid card number, a date another date.  Equal values
get equal pseudonyms in every document, whatever the punctuation, and only the key's owner can
map them back.
"""

from __future__ import annotations

import hmac
import re
import secrets
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream.sources.tables import read_table

ROUNDS = 10
KEY_SETTING = "spark.cinestream.pseudonymKey"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

FORMS = re.compile(
    r"""
    (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?<![A-Za-z0-9])[0-9a-f]{32,}(?![A-Za-z0-9])|(?<![A-Za-z0-9])[0-9A-F]{32,}(?![A-Za-z0-9]))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<day>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d/-]))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<phone>(?<![\d.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]?\d{4}(?![\d-])|(?<![\d.+-])\+\d(?:[ .-]?\(?\d\)?){7,14}(?!\d))
  | (?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))
    """,
    re.VERBOSE | re.ASCII,
)


class Permutation:
    """Keyed permutations of the numbers below any limit, one for each ``kind`` and limit."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, limit: int, kind: str, back: bool = False) -> int:
        """The image of ``value`` among 0 to ``limit`` - 1, or with ``back`` its origin."""
        if limit < 2:
            return value
        half = max(1, ((limit - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        # Python writes only numbers of some thousand digits in decimal.
        label = f"{kind}:{limit if limit.bit_length() < 4096 else hex(limit)}:".encode()
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                if back:
                    left, right = right ^ self._mix(label, ROUNDS - 1 - i, left, mask), left
                else:
                    left, right = right, left ^ self._mix(label, i, right, mask)
            value = left << half | right
            # The network covers a power of four; walking on from values outside stays a permutation.
            if value < limit:
                return value

    def _mix(self, label: bytes, step: int, half: int, mask: int) -> int:
        size = (mask.bit_length() + 7) // 8
        message = label + bytes([step]) + half.to_bytes(size, "big")
        first = hmac.digest(self.key, message, "sha512")
        digest = bytearray(first)
        while len(digest) < size:
            digest += hmac.digest(self.key, first + digest[-64:], "sha512")
        return int.from_bytes(digest[:size], "big") & mask


def luhn_digit(payload: str) -> str:
    total = 0
    for i, c in enumerate(reversed(payload)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _iban_rest(moved: str) -> int:
    return int("".join(str(int(c, 36)) for c in moved)) % 97


def _fill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced in turn by ``characters``."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def _alike(value: str, kind: str, permute: Permutation, back: bool) -> str:
    """Letters and digits permuted together, each staying a letter of its case or a digit."""
    sizes = [10 if c.isdigit() else 26 for c in value]
    number, limit = 0, 1
    for c, size in zip(value, sizes):
        number = number * size + (int(c) if size == 10 else ord(c.lower()) - 97)
        limit *= size
    shape = "".join("9" if size == 10 else "a" for size in sizes)
    number = permute(number, limit, f"{kind}:{shape}", back)
    out = []
    for c, size in zip(reversed(value), reversed(sizes)):
        number, at = divmod(number, size)
        new = str(at) if size == 10 else chr(97 + at)
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def pseudonym(kind: str, value: str, permute: Permutation, back: bool = False) -> str | None:
    """The pseudonym of a found value in the value's own form; None if it fails its check."""
    plain = re.sub(r"[^A-Za-z0-9]", "", value)
    if kind == "email":
        local, _, domain = value.partition("@")
        return _fill(local, _alike(re.sub(r"[^A-Za-z0-9]", "", local), kind, permute, back)) + "@" + domain
    if kind == "secret":
        new = f"{permute(int(plain, 16), 16 ** len(plain), kind, back):0{len(plain)}x}"
        return new.upper() if plain == plain.upper() else new
    if kind == "iban":
        if not 15 <= len(plain) <= 34 or _iban_rest(plain[4:] + plain[:4]) != 1:
            return None
        account = _alike(plain[4:], kind + plain[:2], permute, back)
        return _fill(value, f"{plain[:2]}{98 - _iban_rest(account + plain[:2] + '00'):02d}{account}")
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return None
        number = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "day":
        parts = [int(x) for x in re.split(r"\D", value)]
        year, month, day = parts if "-" in value else reversed(parts)
        swapped = "/" in value and month > 12  # month first
        try:
            ordinal = date(year, *((day, month) if swapped else (month, day))).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= ordinal <= LAST_DAY:
            return None
        new = date.fromordinal(
            FIRST_DAY + permute(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind, back)
        )
        if "-" in value:
            return new.isoformat()
        mark = "/" if "/" in value else "."
        first, second = (new.month, new.day) if swapped else (new.day, new.month)
        return f"{first:02d}{mark}{second:02d}{mark}{new.year}"
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        payload = f"{permute(int(plain[:-1]), 10 ** (len(plain) - 1), kind, back):0{len(plain) - 1}d}"
        return _fill(value, payload + luhn_digit(payload))
    if kind == "ssn":
        area, group, serial = value.split("-")
        if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
            return None
        # Only valid numbers count: 898 areas, 99 groups and 9999 serials.
        at = int(area) - 1 - (int(area) > 666)
        number = (at * 99 + int(group) - 1) * 9999 + int(serial) - 1
        number, serial_at = divmod(permute(number, 898 * 99 * 9999, kind, back), 9999)
        at, group_at = divmod(number, 99)
        return f"{at + 1 + (at >= 665):03d}-{group_at + 1:02d}-{serial_at + 1:04d}"
    # Phone numbers keep their country code; the last ten digits at most are permuted.
    kept = max(0, len(plain) - 10)
    new = f"{permute(int(plain[kept:]), 10 ** (len(plain) - kept), kind, back):0{len(plain) - kept}d}"
    return _fill(value, plain[:kept] + new)


def _candidates(kind: str, value: str) -> list[str]:
    """``value`` and, for card numbers and IBANs, its beginnings that end before a separator.

    What follows such a number, like an expiry date or the next word, can look like its last group.
    """
    if kind not in ("card", "iban"):
        return [value]
    ends = [len(value), *(m.start() for m in reversed(list(re.finditer("[ -]", value))))]
    return [value[:end] for end in ends if sum(map(str.isalnum, value[:end])) >= 13]


def pseudonymised(text: str | None, permute: Permutation) -> tuple[str | None, list[str]]:
    """The text with every valid value replaced, and the kinds replaced in order."""
    kinds: list[str] = []
    if not text:
        return text, kinds

    parts, done, at = [], 0, 0
    while found := FORMS.search(text, at):
        for value in _candidates(found.lastgroup, found.group()):
            if (new := pseudonym(found.lastgroup, value, permute)) is not None:
                kinds.append(found.lastgroup)
                parts += [text[done : found.start()], new]
                done = at = found.start() + len(value)
                break
        else:
            # A valid value may start inside what was found.
            at = found.start() + 1
    return "".join([*parts, text[done:]]), kinds


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session setting ``spark.cinestream.pseudonymKey``.

    Without it a new random key is drawn: values then stay linked within one run only.
    """
    value = spark.conf.get(KEY_SETTING, "") or spark.sparkContext.getConf().get(KEY_SETTING, "")
    return value.encode() if value else secrets.token_bytes(32)


def _replaced(key: bytes):
    @F.pandas_udf("text string, kinds array<string>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        permute = Permutation(key)
        return pd.DataFrame([pseudonymised(t, permute) for t in texts], columns=["text", "kinds"])

    return replace("text")


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, all columns and rows kept.

    NULL and empty texts stay as they are.  Values that fail their check, such as a number that
    only looks like a card, stay too.
    """
    return docs.withColumn("text", _replaced(key)["text"])


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudonymised text with the number and kinds of values replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = docs.select("doc_id", _replaced(pseudonym_key(spark)).alias("done"))
    return done.select(
        "doc_id", "done.text", F.size("done.kinds").alias("n_replaced"), "done.kinds"
    )


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with personal data replaced; ``data_dir`` is not needed."""
    return with_pseudonyms(docs, pseudonym_key(spark))
