"""Auth-log parsing as Spark expressions.

``parse_syslog_headers`` splits classic syslog lines into header fields and the
message; ``classify_auth_events`` assigns one of 22 message kinds (first match in
a fixed order wins) and extracts that kind's fields. Both are projections and
filters over the input, so they run in one pipelined stage per partition.

Messages are read word by word. A fixed opening phrase tells what a message is about; what
follows is split into words, and the places of the words tell the fields. Most SSH messages end in the
same peer (``from`` an address, ``port`` and a number), and all PAM messages begin
with their service and stage, so those parts have one reader each.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import blank_to_null, strip

SPACES = r"(?U)\s+"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _found(kind: str, condition: Column, **fields: Column) -> Column:
    """The kind and its fields where the condition holds, else null."""
    pairs = [x for name, value in fields.items() for x in (F.lit(name), value.cast("string"))]
    values = F.create_map(*pairs)
    return F.when(condition, F.struct(F.lit(kind).alias("kind"), values.alias("fields")))


def _after(message: Column, phrase: str, body: Callable[[Column, Column], Column]) -> Column:
    """The first ``body(rest, words)`` that isn't null, of what follows each occurrence of the phrase.

    A user name may repeat the phrase, so a message isn't given up after the first one.
    """
    parts = F.split(message, re.escape(phrase))
    rests = _bind(parts, lambda p: F.transform(F.sequence(F.lit(2), F.size(p)), lambda k: F.ltrim(
        F.array_join(F.slice(p, k, F.size(p)), phrase))))
    found = F.transform(rests, lambda r: _bind(F.split(r, SPACES), lambda w: body(r, w)))
    return F.when(message.contains(phrase), F.get(F.array_compact(found), F.lit(0)))


def _word(words: Column, at: Column | int) -> Column:
    return F.coalesce(F.get(words, F.lit(at) if isinstance(at, int) else at), F.lit(""))


def _is_address(word: Column) -> Column:
    """Whether a word is an IPv4 address: digits and dots, nothing else."""
    return word.rlike(r"\A[0-9.]+\z")


def _peer(words: Column, at: Column | int) -> tuple[Column, Column, Column]:
    """Whether an address stands at a place, the address, and the port if one follows it."""
    at = F.lit(at) if isinstance(at, int) else at
    port = F.when(_word(words, at + 1) == "port", F.regexp_extract(_word(words, at + 2), r"\A[0-9]+", 0))
    address = _word(words, at)
    return _is_address(address), address, blank_to_null(port)


def _user_from(kind: str, words: Column, at: Column, needs_port: bool = True) -> Column:
    """``<user> from <address>``, with ``port <port>`` or without."""
    known, ip, port = _peer(words, at + 2)
    return _found(kind, (_word(words, at + 1) == "from") & known & (port.isNotNull() if needs_port else F.lit(True)),
                  user=_word(words, at), ip=ip, port=port)


def _skip_invalid(words: Column, at: int = 0) -> Column:
    """Where the user name stands: after ``invalid user``, if those words come before it."""
    named = (_word(words, at) == "invalid") & (_word(words, at + 1) == "user")
    return F.when(named, at + 2).otherwise(at)


def _accepted(rest: Column, w: Column) -> Column:
    method = _word(w, 0)
    known, ip, port = _peer(w, 4)
    usual = method.isin("password", "publickey", "keyboard-interactive") | method.startswith("gssapi")
    return _found("ssh_accepted", usual & (_word(w, 1) == "for") & (_word(w, 3) == "from") & known & port.isNotNull(),
                  method=method, user=_word(w, 2), ip=ip, port=port)


def _too_many_attempts(rest: Column, w: Column) -> Column:
    known, ip, port = _peer(w, 1)
    return F.when(_word(w, 0) == "for", _user_from("ssh_max_attempts", w, _skip_invalid(w, 1))).otherwise(
        _found("ssh_max_attempts", (_word(w, 0) == "from") & known & port.isNotNull(), ip=ip, port=port))


def _not_allowed(rest: Column, w: Column) -> Column:
    refused = (_word(w, 1) == "from") & _is_address(_word(w, 2)) & (_word(w, 3) == "not") & (_word(w, 4) == "allowed")
    why = F.when(_word(w, 5) == "because", F.regexp_extract(rest, r"\bbecause\s+(.+)", 1))
    return _found("ssh_not_allowed", refused, user=_word(w, 0), ip=_word(w, 2), reason=why)


def _disconnected(rest: Column, w: Column) -> Column:
    named = (_word(w, 0) == "invalid") & (_word(w, 1) == "user")
    at = F.when(named, 3).otherwise(0)
    known, ip, port = _peer(w, at)
    # The stage in brackets, directly behind the port.
    stage = F.when(_word(w, at + 3).startswith("["), F.regexp_extract(rest, r"\[([^\]]+)\]", 1))
    return _found("ssh_disconnected", known & port.isNotNull(), user=F.when(named, _word(w, 2)), ip=ip, port=port, reason=stage)


def _received_disconnect(rest: Column, w: Column) -> Column:
    known, ip, port = _peer(w, 0)
    said = lambda k: F.regexp_extract(rest, r"port\s+[0-9]+:\s*([0-9]+):\s*(.+)", k)
    return _found("ssh_recv_disconnect", known & port.isNotNull(), ip=ip, port=port, code=said(1), reason=said(2))


def _sudo_command(message: Column) -> Column:
    """``<user> : <keys>``, where the keys TTY, PWD, USER and COMMAND reach to the end of the line."""
    user = F.regexp_extract(message, r"(\S+?)\s*:(?=\s|\z)", 1)
    key = lambda name: F.regexp_extract(F.substring_index(message, "COMMAND=", 1), name + r"=(\S+)", 1)
    last = F.element_at(F.split(message, SPACES), -1)
    to_end = message.contains("COMMAND=") | last.rlike(r"\A(TTY|PWD|USER)=.|:\z")
    return _found("sudo_command", (user != "") & to_end, user=user, tty=key("TTY"), pwd=key("PWD"), target_user=key("USER"),
                  command=F.when(message.contains("COMMAND="), F.substr(message, F.locate("COMMAND=", message) + F.lit(8))))


def _pam(message: Column, process: Column) -> Column:
    """``pam_unix(<service>:<stage>):`` and a session that opens or closes, or a failed login."""
    def read(rest: Column, _: Column) -> Column:
        tag, said = F.substring_index(rest, "):", 1), F.ltrim(F.substr(rest, F.locate("):", rest) + F.lit(2)))
        service = F.substring_index(tag, ":", 1)
        login = tag == F.concat(service, F.lit(":auth"))
        key = lambda name, value=r"\S+": F.regexp_extract(message, rf"\b{name}=({value})(?=\s|\z)", 1)
        failed = login & said.startswith("authentication failure")

        def session(w: Column) -> Column:
            opened = (_word(w, 0) == "session") & _word(w, 1).isin("opened", "closed") & (_word(w, 2) == "for") \
                & (_word(w, 3) == "user") & (_word(w, 4) != "")
            of = lambda name: opened & process.contains(name) & (tag == f"{name}:session")
            return F.coalesce(
                _found("ssh_session", of("sshd"), action=_word(w, 1), user=_word(w, 4)),
                _found("sudo_session", of("sudo"), action=_word(w, 1), target_user=_word(w, 4),
                       user=F.when(_word(w, 5) == "by", _word(w, 6))),
                _found("cron_session", of("cron"), action=_word(w, 1), user=_word(w, 4)))

        return F.coalesce(
            _bind(F.split(said, SPACES), session),
            _found("sudo_auth_failure", failed & (service == "sudo") & process.contains("sudo"), user=key("user"), ruser=key("ruser")),
            _found("pam_auth_failure", failed, service=service, user=key("user"), ruser=key("ruser"), ip=key("rhost", "[0-9.]+")),
            _found("pam_unknown_user", login & said.rlike(r"\Acheck pass;\s+user unknown"), service=service))

    return _after(message, "pam_unix(", read)


def _switched(kind: str) -> Callable[[Column, Column], Column]:
    return lambda rest, w: _found(kind, (_word(w, 1) == "by") & (_word(w, 2) != ""), target_user=_word(w, 0), user=_word(w, 2))


def _tally(rest: Column, w: Column) -> Column:
    uid = F.regexp_extract(_word(w, 1), r"\A\(uid=([0-9]+)\)\z", 1)
    at = F.when(uid != "", 2).otherwise(1)
    count = F.regexp_extract(_word(w, at + 1), r"\A[0-9]+", 0)
    return _found("pam_tally", (_word(w, at) == "tally") & (count != ""), user=_word(w, 0), uid=uid, tally=count)


def _new_user(rest: Column, w: Column) -> Column:
    number = lambda k, name: F.regexp_extract(_word(w, k), rf"\A{name}=([0-9]+)", 1)
    return _found("useradd", _word(w, 0).rlike(r"\Aname=.+,\z") & (number(1, "UID") != "") & (number(2, "GID") != ""),
                  user=F.regexp_replace(F.substr(_word(w, 0), F.lit(6)), r",\z", ""), uid=number(1, "UID"), gid=number(2, "GID"))


def _named(kind: str) -> Callable[[Column, Column], Column]:
    return lambda rest, w: _found(kind, F.btrim(_word(w, 0), F.lit("'")) != "", user=F.btrim(_word(w, 0), F.lit("'")))


def _new_session(rest: Column, w: Column) -> Column:
    full_stop = lambda x: F.regexp_replace(x, r"\.\z", "")
    return _found("logind_new_session", (_word(w, 1) == "of") & (_word(w, 2) == "user") & (_word(w, 3) != ""),
                  session_id=full_stop(_word(w, 0)), user=full_stop(_word(w, 3)))


def _removed_session(rest: Column, w: Column) -> Column:
    return _found("logind_removed_session", _word(w, 0) != "", session_id=F.regexp_replace(_word(w, 0), r"\.\z", ""))


def _read_message(message: Column, process: Column) -> Column:
    """Kind and fields of a message; null for unknown ones. ``process`` is in lower case."""
    after = lambda phrase, body: _after(message, phrase, body)
    ssh = F.coalesce(
        after("Accepted ", _accepted),
        after("Failed password for ", lambda r, w: _user_from("ssh_failed_password", w, _skip_invalid(w))),
        after("Invalid user ", lambda r, w: _user_from("ssh_invalid_user", w, F.lit(0), needs_port=False)),
        after("maximum authentication attempts exceeded ", _too_many_attempts),
        after("User ", _not_allowed),
        after("Disconnected from ", _disconnected), after("Connection closed by ", _disconnected),
        after("Received disconnect from ", _received_disconnect))
    return F.coalesce(
        F.when(process.contains("sshd"), ssh),
        F.when(process.contains("sudo"), _sudo_command(message)),
        _pam(message, process),
        after("Successful su for ", _switched("su_success")), after("FAILED su for ", _switched("su_failed")),
        after("pam_tally: user ", _tally), after("pam_tally2: user ", _tally),
        after("new user: ", _new_user),
        after("delete user ", _named("userdel")), after("remove user ", _named("userdel")),
        after("change user ", _named("usermod")), after("changed user ", _named("usermod")),
        after("New session ", _new_session), after("Removed session ", _removed_session))


FIELDS = ["user", "target_user", "ip", "port", "method", "command", "tty", "pwd", "action",
          "reason", "service", "uid", "gid", "ruser", "tally", "session_id", "code"]
FIELD_TYPES = {"port": "int", "uid": "bigint", "tally": "bigint"}

CLASSIFIED_COLUMNS = ["line_id", "timestamp", "host", "process", "kind", "user", "target_user",
                      "ip", "port", "method", "command", "tty", "pwd", "action", "reason",
                      "service", "uid", "gid", "ruser", "tally", "session_id", "code"]


def with_stripped_line(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Delivered lines with the stripped text; copies, which share ``line_id``, are dropped if ``distinct``."""
    lines = lines.select("line_id", "line")
    if distinct:
        lines = lines.dropDuplicates(["line_id", "line"])
    return lines.withColumn("raw_line", strip(F.col("line")))


def _header_columns(df: DataFrame, year: int) -> DataFrame:
    """Add the words before the message as ``_h``, the process tag as ``_tag``, and the ``timestamp``; null for other lines."""
    raw = F.col("raw_line")
    # Month, day, time, host, process tag, and the message as it stands.
    df = df.withColumn("_h", F.when(~raw.startswith("#"), F.split(raw, SPACES, 6)))
    h = lambda k: F.get("_h", F.lit(k))
    tag = F.when(h(5).isNotNull() & h(4).rlike(r"(?U)\A[\w.@-]+(\[[0-9]+\])?:\z"), F.rtrim(h(4), F.lit(":")))
    stamp = F.concat_ws(" ", F.lit(str(year)), h(0), h(1), h(2))
    return df.withColumn("_tag", tag).withColumn("timestamp", F.when(
        tag.isNotNull(), F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss"))))


def keep_where(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``.

    Written as a generator over a zero-or-one element array. Catalyst cannot push
    later filters below a generator, so it never inlines the regex-heavy columns
    into a filter: every regex runs once per row, and the generated code of each
    stage stays small.
    """
    keep = F.when(condition, F.struct(*columns))
    return df.select(F.inline(F.array_compact(F.array(keep))))


def parse_syslog_headers(lines: DataFrame, year: int = 2026, distinct: bool = True) -> DataFrame:
    """Keep classic syslog records and split them into header fields and message.

    Blank, ``#`` comment, other header shapes and impossible dates are dropped.
    The year is a parameter because syslog lines carry none; times are UTC.
    Without ``distinct`` copies of a line stay, as on a stream, which would have to remember every line.
    """
    df = _header_columns(with_stripped_line(lines, distinct), year)
    return keep_where(df, F.col("timestamp").isNotNull(), [
        F.col("line_id"), F.col("timestamp"),
        F.get("_h", F.lit(3)).alias("host"),
        F.substring_index("_tag", "[", 1).alias("process"),
        blank_to_null(F.regexp_extract("_tag", r"\[([0-9]+)\]", 1)).try_cast("bigint").alias("pid"),
        F.get("_h", F.lit(5)).alias("message"),
        F.col("raw_line"),
    ])


def classify_auth_events(parsed: DataFrame) -> DataFrame:
    """Assign each parsed line its message kind and extract that kind's fields.

    Absent and empty fields are null, and so are addresses other than IPv4. A user's
    ``(uid=...)`` suffix is dropped. Messages of no known kind stay as ``unknown``.
    """
    read = parsed.withColumn("_read", _read_message(F.col("message"), F.lower("process")))
    read = keep_where(read, F.lit(True), [F.col(c) for c in read.columns])
    fields = []
    for field in FIELDS:
        value = strip(F.try_element_at("_read.fields", F.lit(field)))
        if field in ("user", "target_user"):
            value = F.regexp_replace(value, r"\(uid=[^)]*\)\z", "")
        value = blank_to_null(value)
        fields.append((value.try_cast(FIELD_TYPES[field]) if field in FIELD_TYPES else value).alias(field))
    out = read.select("line_id", "timestamp", "host", "process", "pid", "message", "raw_line",
                      F.coalesce("_read.kind", F.lit("unknown")).alias("kind"), *fields)
    return keep_where(out, F.lit(True), [F.col(c) for c in out.columns])


def parse_quality(lines: DataFrame, year: int = 2026) -> DataFrame:
    """One row: distinct lines, lines parsed as syslog records, skipped, skipped %."""
    df = _header_columns(with_stripped_line(lines), year)
    agg = df.agg(F.count("*").alias("total"),
                 F.count_if(F.col("timestamp").isNotNull()).alias("parsed"))
    return agg.select(
        "total", "parsed", (F.col("total") - F.col("parsed")).alias("skipped"),
        (F.lit(100.0) * (F.col("total") - F.col("parsed"))
         / F.greatest(F.col("total"), F.lit(1))).alias("skipped_pct"))
