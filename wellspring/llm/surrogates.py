"""Replacing personal data and secrets in texts by consistent surrogates."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpointed

TITLES = {
    "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sir": "m", "господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "госпожа": "f",
    "Dr": "n", "Prof": "n",
}

# Cards have 13 to 19 digits, in groups of four if in any; ISBNs are none. Phone numbers have a country code, an area code in
# brackets or the groups 3-3-4. Dates, ranges of years and plain counts have neither form.
CARD = r"(?!97[89]\d{10}(?!\d))\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
IPV6 = r"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"

# In order of precedence where two kinds start at one place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": rf"(?<![\w.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\w]|\.\d)|{IPV6}",
    "secret": r"(?<!\w)(?=[A-Za-z_-]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA|xox[abp])[-_]?[A-Za-z0-9_-]{12,})(?!\w)",
    "number": rf"(?<![\w.,+-])(?:{CARD}|{PHONE})(?![\w]|[.,-]\d)",
    "person": rf"(?<!\w)(?:{'|'.join(TITLES)})\.? (?:[^\W\d_a-zа-я][^\W\d_]+(?:[ -](?=[^\W\d_a-zа-я][^\W\d_]))?){{1,3}}",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
# In texts with titled names, also any capitalised word, which may be one of them.
PERSON = re.compile(f"(?P<person>{PATTERNS['person']})")
MENTION = re.compile(rf"{ENTITY.pattern}|(?<!\w)(?P<word>[^\W\d_a-zа-я][^\W\d_]+)(?!\w)")
HINT, WORD_END = re.compile(r"[\d@]"), re.compile(r"\s|$")
SYLLABLES = {"latin": ("ba de fi go lu ma ne pi ro su ta ve wi zo ha ke".split(), "n", "a"), "cyrillic": ("ба де фи го лу ма не пи ро су та ве ви зо ха ке".split(), "н", "а")}

TRIES = 8  # surrogates tried before they get one character longer


def _digits(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """An endless stream of pseudo-random bytes that only the key reproduces."""
    block = 0
    while True:
        yield from hmac.new(key, f"{kind}\0{value}\0{attempt}\0{block}".encode(), hashlib.sha256).digest()
        block += 1


def _name(word: str, role: str, key: bytes, attempt: int) -> str:
    stream = _digits(key, role, word, attempt)
    syllables, male, female = SYLLABLES["cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"]
    return "".join(syllables[next(stream) % 16] for _ in range(4 + attempt)) + {"m": male, "f": female}.get(role, "")


def _cased(made: str, name: str) -> str:
    return made.upper() if name.isupper() and len(name) > 1 else made.capitalize()


def _check_sum(number: str) -> int:
    """What the digits of a card number add up to, modulo 10, every second one from the end doubled: 0 if it is valid."""
    digits = [int(c) for c in reversed(number) if c.isdecimal()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """A replacement of the same kind, script and format: digits for digits, letters of equal case for letters.

    Country codes, separators and the domain's last part stay, and so does the validity of a card number; each number of an IP address stays below 256.
    A person's entry is ``role:name`` with the role m, f or n (given name by gender of the title) or s (surname); name and
    surrogate are in lower case.

    Free surrogates never run out: names get a syllable longer with each attempt. Other values keep their length
    for ``TRIES`` attempts, which fail only if most values of the format are in use, and then grow by a character per
    ``TRIES`` attempts. IP addresses then become private IPv6 addresses.
    """
    if kind == "person":
        role, _, name = value.partition(":")
        return _name(name, role, key, attempt)
    stream = _digits(key, kind, value, attempt)
    if kind == "ip" and (attempt >= TRIES or ":" in value):
        return str(ipaddress.IPv6Address(b"\xfd" + bytes(islice(stream, 15))))
    if kind == "ip":
        return ".".join(str(next(stream)) for _ in range(4))
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)
    keep = len(re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]) if kind == "number" else 0
    end = value.rfind(".") if kind == "email" else len(value)
    out = [value[:keep]]
    for c in value[keep:end] + ("0" if kind == "number" else "a") * (attempt // TRIES):
        if hexadecimal:
            made = "0123456789abcdef"[next(stream) % 16]
            out.append(made.upper() if value.isupper() else made)
        elif c.isdecimal():
            out.append(str(next(stream) % 10))
        elif c.isalpha():
            made = chr(97 + next(stream) % 26)
            out.append(made.upper() if c.isupper() else made)
        else:
            out.append(c)
    if kind == "number" and sum(map(str.isdecimal, value)) > 12 and not _check_sum(value):
        out[-1] = str((int(out[-1]) - _check_sum("".join(out))) % 10)
    return "".join(out) + value[end:]


def entities(match: re.Match) -> list[tuple[str, str, str]]:
    """(kind, entry, text) of the parts of a match that are replaced: names word by word, else the whole match.

    A name's words are entries of their own, so that a mention by surname alone is replaced alike.
    """
    kind, text = match.lastgroup, match[0]
    if kind != "person":
        return [(kind, text, text)]
    title, *names = re.split("[ -]", text)
    role = TITLES[title.rstrip(".")]
    return [(kind, f"{role if i < len(names) - 1 else 's'}:{name.casefold()}", name) for i, name in enumerate(names)]


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that hold all its entities: runs of words with a digit or @, and lines with a title.

    Entities never span lines, and every word of one without a title has a digit or @.
    """
    done = 0
    if any(title in text for title in TITLES):
        for line in text.split("\n"):
            yield done, done + len(line)
            done += len(line) + 1
        return
    hint = HINT.search(text)
    while hint:
        start = max(text.rfind(c, done, hint.start()) for c in " \n\t") + 1 or done
        while hint:
            done = WORD_END.search(text, hint.start()).start()
            hint = HINT.search(text, done)
            if not hint or len(text[done : hint.start()].split()) > 1 or "\n" in text[done : hint.start()]:
                break
        yield start, done


def find_entities(text: str) -> Iterator[tuple[str, str, str]]:
    for start, end in stretches(text):
        for match in ENTITY.finditer(text[start:end]):
            yield from entities(match)


def replace_entities(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many entities it had.

    Names that stand after a title are replaced in the whole text, with or without one. If a name has several
    surrogates, for different titles, a mention without title takes that of the last titled one before it.
    """
    count = 0
    named: dict[str, str] = {}
    if any(title in text for title in TITLES):
        for match in PERSON.finditer(text):
            for _, entry, name in entities(match):
                named.setdefault(name.casefold(), entry)

    def replaced(match: re.Match) -> str:
        nonlocal count
        if match.lastgroup == "word":
            entry = named.get(match[0].casefold())
            if entry is None or match[0].islower():
                return match[0]
            count += 1
            return _cased(surrogate("person", entry, key, attempts.get(("person", entry), 0)), match[0])
        count += 1
        found = entities(match)
        made = [surrogate(kind, entry, key, attempts.get((kind, entry), 0)) for kind, entry, _ in found]
        if match.lastgroup != "person":
            return made[0]
        out, at = [], match[0].index(" ") + 1
        out.append(match[0][:at])
        for (_, entry, name), new in zip(found, made):
            named[name.casefold()] = entry
            begin = match[0].index(name, at) if name else at
            out += [match[0][at:begin], _cased(new, name)]
            at = begin + len(name)
        return "".join(out) + match[0][at:]

    pattern = MENTION if named else ENTITY
    out, done = [], 0
    for start, end in stretches(text):
        out += [text[done:start], pattern.sub(replaced, text[start:end])]
        done = end
    return "".join(out) + text[done:], count


def _settled_attempts(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entry`` and ``attempt`` of the entries whose first surrogate was taken.

    A surrogate is taken if it is a real entry of its kind or another entry with a smaller hash has it. Each round
    tries the next surrogate for those only. As surrogates get longer with the attempts, all find a free one.
    """

    @F.pandas_udf("string")
    def make(kind: pd.Series, entry: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, e, key, a) for k, e, a in zip(kind, entry, attempt)])

    role = F.when(F.col("kind") == "person", F.substring("entry", 1, 1)).otherwise("")
    state = found.select("kind", "entry", F.lit(0).alias("attempt"))
    real = found.select(F.col("kind").alias("real_kind"), F.when(F.col("kind") == "person", F.expr("substring(entry, 3)")).otherwise(F.col("entry")).alias("real")).distinct()
    while True:
        made = checkpointed(state.withColumn("made", make("kind", "entry", "attempt")).withColumn("role", role))
        turn = F.row_number().over(Window.partitionBy("kind", "role", "made").orderBy("attempt", F.xxhash64("entry"), "entry"))
        placed = made.withColumn("turn", turn).join(real, (F.col("kind") == F.col("real_kind")) & (F.col("made") == F.col("real")), "left")
        taken = (F.col("turn") > 1) | F.col("real").isNotNull()
        state = checkpointed(placed.select("kind", "entry", (F.col("attempt") + taken.cast("int")).alias("attempt"), taken.alias("taken")))
        if not state.where("taken").take(1):
            return state.where("attempt > 0").select("kind", "entry", "attempt")
        state = state.drop("taken")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with surrogates and ``entities`` (long), one row per document.

    E-mail and IP addresses, phone and card numbers, secrets, and names after a title (with
    their other mentions in the same text) are replaced everywhere by values that depend on ``key`` and the original only. Over all documents, different originals
    of a kind have different surrogates, none of which is an original. Only originals whose first surrogate was
    taken need a lookup; all others are made where they stand.

    Null texts stay null. Rows that repeat a doc_id are replaced alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(i, k, e) for i, text in zip(batch["doc_id"], batch["text"]) if text for k, e, _ in find_entities(text)}
            yield pd.DataFrame(list(rows), columns=["doc_id", "kind", "entry"]).astype({"doc_id": "Int64"})

    places = checkpointed(texts.mapInPandas(find, "doc_id long, kind string, entry string"))
    retried = _settled_attempts(places.select("kind", "entry").distinct(), key)
    lookups = places.join(retried, ["kind", "entry"]).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "entry", "attempt")).alias("lookups"))

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["lookups"]):
                attempts = {} if found is None else {(x["kind"], x["entry"]): x["attempt"] for x in found}
                rows.append((None, 0) if text is None else replace_entities(text, key, attempts))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": [r[0] for r in rows], "entities": [r[1] for r in rows]})

    lookups = lookups.withColumnRenamed("doc_id", "found_in")
    joined = texts.join(lookups, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select("doc_id", "text", "lookups")
    return joined.mapInPandas(replace, "doc_id long, text string, entities long")
