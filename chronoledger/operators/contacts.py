"""Customer phone-contact mart.

Steps, in the order that gives the mart its meaning:

1. Map every contact to its master customer (``mdm_customer_rk``) through the master
   source's links, falling back to the contact's own customer. Contacts of any date or
   type take part.
2. Flag duplicates over *all* mapped rows: a row is a duplicate when at least two mapped
   rows with the same number end inside its closed validity interval (itself included).
   The test is asymmetric and is not interval overlap.
3. Rank each master customer's rows across its whole history, twice: with duplicates last
   (``main_dup``) and without that key (``main_phone``). Rank 1 is the main phone.
4. Keep rows of customers that are current individuals from the master source.

A repeated link makes identical mapped rows. They are carried as one row with a copy
count and only expanded at the end, so hot links do not multiply the work in between.

The mart's rules spell codes in two cases and test one flag both as a boolean and as
text; those only agree under some SQL dialects, so three readings are offered as
:class:`Dialect` values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import INDIVIDUAL_DESC, MASTER_SOURCE, PHONE_TYPE_PRIORITY, SOURCE_PRIORITY, priority
from ..functions.temporal import valid_at
from .periods import merged_periods, numbered_runs, overlap
from .sequence import SortTerm, asc, day_number, desc, ordered_scan, order_struct
from .sizing import broadcast_if_small

COPIES = "_copies"
CONTACT_COLS = [
    "contact_id",
    "counterparty_rk",
    "contact_desc",
    "contact_type_cd",
    "contact_quality_code",
    "trust_system_flg",
    "src_cd",
    "effective_from_date",
    "effective_to_date",
]
MART_COLS = [
    "mdm_customer_rk",
    "phone_type_cd",
    "business_start_dt",
    "business_end_dt",
    "phone_num",
    "notification_flg",
    "atm_flg",
    "trust_system_flg",
    "duplication_flg",
    "main_dup_flg",
    "main_phone_flg",
]


@dataclass(frozen=True)
class Dialect:
    """How the mart script's code comparisons, LIKEs and NULL ordering are read."""

    name: str
    lower_codes: bool  # source and type codes lower-cased before the priority lookup
    unlisted_first: bool  # codes missing from the priority lists sort first
    null_start_first: bool  # a NULL start date sorts first under "latest first"
    like_ignores_case: bool  # LIKE on quality code and on the notification and ATM flags
    trust_as_text: bool  # output trust flag is the boolean's text compared with '1'


NORMALIZED = Dialect("normalized", True, False, False, True, False)
POSTGRES = Dialect("postgres", False, False, True, False, True)
SQLITE = Dialect("sqlite", False, True, False, True, False)
DIALECTS = {d.name: d for d in (NORMALIZED, POSTGRES, SQLITE)}


def _like(c: Column, pattern: str, ignore_case: bool) -> Column:
    return c.ilike(pattern) if ignore_case else c.like(pattern)


def current_parties(
    party: DataFrame,
    type_dict: DataFrame,
    as_of,
    type_desc: str = INDIVIDUAL_DESC,
    src: str = MASTER_SOURCE,
) -> DataFrame:
    """Customer rows valid at ``as_of`` from ``src`` whose type is ``type_desc`` at ``as_of``.

    An inner join: two valid versions or a repeated dictionary row give several rows. The
    type dictionary is a code list; it is broadcast when it is small enough.
    """
    p = party.where(valid_at(as_of) & (F.col("src_cd") == F.lit(src)))
    d = type_dict.where(valid_at(as_of) & (F.col("counterparty_type_desc") == F.lit(type_desc))).select(
        "counterparty_type_cd", "counterparty_type_desc"
    )
    return p.join(broadcast_if_small(d), "counterparty_type_cd").select(
        "counterparty_rk",
        "counterparty_type_cd",
        "src_cd",
        "effective_from_date",
        "effective_to_date",
        "counterparty_type_desc",
    )


def individual_periods(party: DataFrame, type_dict: DataFrame, type_desc: str = INDIVIDUAL_DESC,
                       src: str = MASTER_SOURCE) -> DataFrame:
    """Unbroken runs of days on which a customer is an individual: ``counterparty_rk, mart_from, mart_to``.

    On each of these days :func:`current_parties` finds the customer.
    """
    p = party.where(F.col("src_cd") == F.lit(src)).alias("p")
    t = type_dict.where(F.col("counterparty_type_desc") == F.lit(type_desc)).distinct()
    bounds = [F.col(f"{side}.effective_{end}_date") for side in ("p", "t") for end in ("from", "to")]
    first, last = overlap(*bounds)
    spans = p.join(broadcast_if_small(t).alias("t"), F.col("p.counterparty_type_cd") == F.col("t.counterparty_type_cd")).select(
        "p.counterparty_rk", first.alias("mart_from"), last.alias("mart_to")
    )
    return merged_periods(spans.where(F.col("mart_from").isNotNull()), ["counterparty_rk"], "mart_from", "mart_to", party)


def party_copies(parties: DataFrame) -> DataFrame:
    """Number of current-party rows per customer key."""
    return parties.groupBy(F.col("counterparty_rk").alias("_party_rk")).agg(F.count(F.lit(1)).alias("_party_rows"))


def mapped_contacts(contact: DataFrame, links: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """Contacts with ``mdm_customer_rk`` and a copy count.

    Each contact maps once per ``src`` link of its customer to the link's master (its own
    key when the master is NULL), and once to its own key when it has no such link.
    Identical mappings are one row with ``_copies`` = how many there are.
    """
    master = (
        links.where(F.col("src_cd") == F.lit(src))
        .select(
            F.col("counterparty_rk").alias("_link_rk"),
            F.coalesce("uniq_counterparty_rk", "counterparty_rk").alias("_master_rk"),
        )
        .groupBy("_link_rk", "_master_rk")
        .agg(F.count(F.lit(1)).alias("_link_copies"))
    )
    joined = contact.select(*CONTACT_COLS).join(master, F.col("counterparty_rk") == F.col("_link_rk"), "left")
    return joined.select(
        *CONTACT_COLS,
        F.coalesce("_master_rk", "counterparty_rk").alias("mdm_customer_rk"),
        F.coalesce("_link_copies", F.lit(1)).cast("long").alias(COPIES),
    )


def expand_copies(df: DataFrame, copies: Column | str = COPIES) -> DataFrame:
    """One row per copy."""
    c = F.col(copies) if isinstance(copies, str) else copies
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), c.cast("int")))).drop("_copy")


def count_ends_within(
    rows: DataFrame,
    number: str = "contact_desc",
    lo: str = "effective_from_date",
    hi: str = "effective_to_date",
    weight: Column | None = None,
) -> DataFrame:
    """For each distinct ``(number, lo, hi)``: how many rows with that number end in ``[lo, hi]``.

    ``#(ends <= hi) - #(ends < lo)`` within one number, from a running count over end dates
    (pre-aggregated per number and day) and two probes per interval. No self-join, and a
    number shared by many rows is split across tasks by the ordered scan. Rows with a NULL
    number, a NULL bound or ``lo > hi`` get no entry (a count of 0).
    """
    w = weight if weight is not None else F.lit(1)
    points = (
        rows.where(F.col(number).isNotNull() & F.col(hi).isNotNull())
        .groupBy(F.col(number).alias("_num"), F.col(hi).alias("_day"))
        .agg(F.sum(w).cast("long").alias("_w"))
        .select("_num", "_day", F.lit(1).alias("_kind"), "_w", F.lit(None).cast("date").alias("_lo"),
                F.lit(None).cast("date").alias("_hi"))
    )
    intervals = (
        rows.where(F.col(number).isNotNull() & F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
        .select(F.col(number).alias("_num"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
        .distinct()
    )
    probes = intervals.select(
        "_num",
        F.explode(
            F.array(
                F.struct(F.col("_lo").alias("_day"), F.lit(0).alias("_kind")),
                F.struct(F.col("_hi").alias("_day"), F.lit(2).alias("_kind")),
            )
        ).alias("_p"),
        "_lo",
        "_hi",
    ).select("_num", "_p._day", "_p._kind", F.lit(0).cast("long").alias("_w"), "_lo", "_hi")
    events = points.unionByName(probes)
    scanned = ordered_scan(
        events,
        keys=["_num"],
        order=[asc("_day"), asc("_kind")],
        split_value=day_number(F.col("_day")),
        running={"_cum": F.col("_w")},
        # each input row adds at most one end point and two probes to its number
        key_counts_from=rows.select(F.col(number).alias("_num")),
        key_count_weight=3,
    )
    at_probe = scanned.where(F.col("_kind") != 1).groupBy("_num", "_lo", "_hi").agg(
        (F.sum(F.when(F.col("_kind") == 2, F.col("_cum")).otherwise(0))
         - F.sum(F.when(F.col("_kind") == 0, F.col("_cum")).otherwise(0))).alias("_n")
    )
    return at_probe.select(
        F.col("_num").alias(number), F.col("_lo").alias(lo), F.col("_hi").alias(hi), F.col("_n").cast("long").alias("n")
    )


def with_duplicate_counts(mapped: DataFrame) -> DataFrame:
    """Mapped rows with ``cnt_dubl_phone`` (the count when above 1, else NULL)."""
    counts = count_ends_within(mapped, weight=F.col(COPIES))
    keys = ["contact_desc", "effective_from_date", "effective_to_date"]
    joined = mapped.join(counts, keys, "left")
    return joined.withColumn(
        "cnt_dubl_phone", F.when(F.col("n") > 1, F.col("n")).cast("long")
    ).drop("n")


def rank_order(dialect: Dialect, prefer_unique: bool) -> list[SortTerm]:
    """The ranking of a customer's contacts, best first, ending with ``contact_id``."""
    src = priority("src_cd", SOURCE_PRIORITY, lower=dialect.lower_codes)
    typ = priority("contact_type_cd", PHONE_TYPE_PRIORITY, lower=dialect.lower_codes)
    terms = []
    if prefer_unique:
        terms.append(asc(F.when(F.col("cnt_dubl_phone").isNull(), 0).otherwise(1)))
    terms += [
        asc(F.when(F.col("trust_system_flg") == F.lit(True), 0).otherwise(1)),
        asc(F.when(_like(F.col("contact_quality_code"), "%good%", dialect.like_ignores_case), 0).otherwise(1)),
        asc(src, nulls_first=dialect.unlisted_first),
        asc(typ, nulls_first=dialect.unlisted_first),
        desc(day_number(F.col("effective_from_date")), nulls_first=dialect.null_start_first),
        asc("contact_id"),
    ]
    return terms


def _rank_split(dialect: Dialect, prefer_unique: bool) -> Column:
    """A whole number that never decreases along :func:`rank_order` but for its last term (balances hot customers)."""
    order = rank_order(dialect, prefer_unique)
    packed = F.lit(0).cast("double")
    for term in order[:-2]:
        e = term.expr
        unlisted = 0 if term.nulls_first else 7
        packed = packed * 8 + F.coalesce(e, F.lit(unlisted)).cast("double")
    date_term = order[-2]
    day = date_term.expr
    far = F.lit(1 << 21)
    day_key = F.when(day.isNull(), F.lit(0) if date_term.nulls_first else far * 2).otherwise(far - day)
    return packed * (1 << 23) + day_key.cast("double")


def rank_contacts(dup_marked: DataFrame, dialect: Dialect = NORMALIZED, prefer_unique: bool = True,
                  name: str = "rn") -> DataFrame:
    """Row numbers per ``mdm_customer_rk``; identical copies take consecutive numbers.

    Returns one row per copy. The numbering is a skew-aware running count of copies.
    """
    order = rank_order(dialect, prefer_unique)
    scanned = ordered_scan(
        dup_marked,
        keys=["mdm_customer_rk"],
        order=order,
        split_value=_rank_split(dialect, prefer_unique),
        running={"_upto": F.col(COPIES)},
        tie_value=F.col("contact_id"),
    )
    numbered = scanned.withColumn(
        name, F.explode(F.sequence((F.col("_upto") - F.col(COPIES) + 1).cast("int"), F.col("_upto").cast("int")))
    )
    return numbered.drop("_upto")


def first_ranked(dup_marked: DataFrame, dialect: Dialect, prefer_unique: bool, name: str) -> DataFrame:
    """The rank-1 contact per customer as ``(mdm_customer_rk, contact_id)``.

    Rank 1 is the minimum of the ranking order, a partial aggregation per customer.
    """
    order = rank_order(dialect, prefer_unique)
    best = F.min(F.struct(order_struct(order).alias("o"), F.col("contact_id").alias("cid")))
    return dup_marked.groupBy("mdm_customer_rk").agg(best.alias("_b")).select(
        "mdm_customer_rk", F.col("_b.cid").alias("contact_id"), F.lit(True).alias(name)
    )


def flagged_contacts(contact: DataFrame, links: DataFrame, dialect: Dialect = NORMALIZED) -> DataFrame:
    """Mapped contacts with duplicate counts and the two rank-1 marks (``_win_dup``, ``_win_phone``).

    None of this depends on the run date, so several mart builds can share it.
    """
    mapped = with_duplicate_counts(mapped_contacts(contact, links))
    return mapped.join(rank_one_marks(mapped, dialect), ["mdm_customer_rk", "contact_id"], "left")


def rank_one_marks(dup_marked: DataFrame, dialect: Dialect = NORMALIZED) -> DataFrame:
    """Rank-1 contacts of both rankings in one aggregation per customer.

    One row per ``(mdm_customer_rk, contact_id)`` that wins at least one ranking, with
    ``_win_dup`` and ``_win_phone`` marks (NULL where it does not win).
    """
    def best(prefer_unique: bool) -> Column:
        order = rank_order(dialect, prefer_unique)
        return F.min(F.struct(order_struct(order).alias("o"), F.col("contact_id").alias("cid")))["cid"]

    both = dup_marked.groupBy("mdm_customer_rk").agg(best(True).alias("_dup"), best(False).alias("_phone"))
    same = F.col("_dup") == F.col("_phone")
    picks = F.when(
        same, F.array(F.struct(F.col("_dup").alias("contact_id"), F.lit(True).alias("d"), F.lit(True).alias("p")))
    ).otherwise(
        F.array(
            F.struct(F.col("_dup").alias("contact_id"), F.lit(True).alias("d"), F.lit(None).cast("boolean").alias("p")),
            F.struct(F.col("_phone").alias("contact_id"), F.lit(None).cast("boolean").alias("d"), F.lit(True).alias("p")),
        )
    )
    return both.select("mdm_customer_rk", F.explode(picks).alias("w")).select(
        "mdm_customer_rk", F.col("w.contact_id").alias("contact_id"),
        F.col("w.d").alias("_win_dup"), F.col("w.p").alias("_win_phone"),
    )


def mart_rows(flagged: DataFrame, parties: DataFrame, dialect: Dialect = NORMALIZED) -> DataFrame:
    """Mart rows (columns :data:`MART_COLS`) of flagged contacts whose master is a current party.

    Each mapped row appears once per current-party row of its master customer; the main
    flags go to the first copy of the rank-1 row.
    """
    counts = party_copies(parties)
    rows = flagged.join(counts, F.col("mdm_customer_rk") == F.col("_party_rk"), "inner")
    # copies of one mapped row: the first copy (times each party row) carries the main flags
    total = F.col(COPIES) * F.col("_party_rows")
    exploded = rows.withColumn("_i", F.explode(F.sequence(F.lit(1), total.cast("int"))))
    first_copy = F.col("_i") <= F.col("_party_rows")
    typ = F.col("contact_type_cd")
    if dialect.trust_as_text:
        trust_out = F.when(F.col("trust_system_flg").isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    else:
        trust_out = F.col("trust_system_flg")
    return exploded.select(
        F.col("mdm_customer_rk").cast("long").alias("mdm_customer_rk"),
        typ.alias("phone_type_cd"),
        F.col("effective_from_date").alias("business_start_dt"),
        F.col("effective_to_date").alias("business_end_dt"),
        F.col("contact_desc").alias("phone_num"),
        _like(typ, "NotificPhone", dialect.like_ignores_case).alias("notification_flg"),
        _like(typ, "ATM%", dialect.like_ignores_case).alias("atm_flg"),
        trust_out.alias("trust_system_flg"),
        F.col("cnt_dubl_phone").isNotNull().alias("duplication_flg"),
        (F.coalesce(F.col("_win_dup"), F.lit(False)) & first_copy).alias("main_dup_flg"),
        (F.coalesce(F.col("_win_phone"), F.lit(False)) & first_copy).alias("main_phone_flg"),
    )


def phone_mart(
    party: DataFrame,
    type_dict: DataFrame,
    contact: DataFrame,
    links: DataFrame,
    as_of,
    dialect: Dialect = NORMALIZED,
) -> DataFrame:
    """The contact mart of current individual customers at ``as_of``."""
    flagged = flagged_contacts(contact, links, dialect)
    return mart_rows(flagged, current_parties(party, type_dict, as_of), dialect)


def mart_periods(party: DataFrame, type_dict: DataFrame, contact: DataFrame, links: DataFrame) -> DataFrame:
    """When each contact belongs to the mart, for all run dates at once.

    One row per master customer, contact and unbroken run of days on which the customer is an
    individual. The rows with ``mart_from <= day <= mart_to`` are the contacts in that day's mart,
    each once; the contact's own dates do not limit them.
    """
    individuals = individual_periods(party, type_dict).withColumnRenamed("counterparty_rk", "mdm_customer_rk")
    return mapped_contacts(contact, links).join(individuals, "mdm_customer_rk").select(
        "mdm_customer_rk",
        "contact_id",
        "mart_from",
        "mart_to",
        F.col("contact_desc").alias("phone_num"),
        F.col("contact_type_cd").alias("phone_type_cd"),
        F.col("effective_from_date").alias("business_start_dt"),
        F.col("effective_to_date").alias("business_end_dt"),
    )


def dialled_number(c: Column) -> Column:
    """A phone number without its spaces; NULL for a text that is no number of 8 to 15 digits after a plus."""
    bare = F.replace(c, F.lit(" "), F.lit(""))
    return F.when(bare.rlike(r"\A\+[0-9]{8,15}\z"), bare)


def phone_book_rejects(contact: DataFrame) -> DataFrame:
    """Contacts that no phone book can hold, with ``reject_reason``."""
    lo, hi = F.col("effective_from_date"), F.col("effective_to_date")
    reason = (
        F.when(dialled_number(F.col("contact_desc")).isNull(), F.lit("no_phone_number"))
        .when(lo.isNull() | hi.isNull(), F.lit("missing_date"))
        .when(lo > hi, F.lit("reversed_dates"))
    )
    return contact.select(*CONTACT_COLS, reason.alias("reject_reason")).where(reason.isNotNull())


def phone_book(contact: DataFrame, links: DataFrame) -> DataFrame:
    """Each master customer's numbers in one spelling, with the unbroken periods in which they were valid.

    ``contacts`` counts the contacts that a period is made of, ``trusted`` tells whether a source trusts one.
    """
    usable = contact.where(dialled_number(F.col("contact_desc")).isNotNull() & (F.col("effective_from_date") <= F.col("effective_to_date")))
    rows = mapped_contacts(usable, links).select(
        "mdm_customer_rk",
        dialled_number(F.col("contact_desc")).alias("phone_num"),
        F.col("effective_from_date").alias("valid_from"),
        F.col("effective_to_date").alias("valid_to"),
        "contact_id",
        "trust_system_flg",
    )
    keys = ["mdm_customer_rk", "phone_num"]
    runs = numbered_runs(rows, keys, "valid_from", "valid_to").drop("valid_to")
    return (
        rows.join(runs, [*keys, "valid_from"])
        .groupBy(*keys, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.count_distinct("contact_id").alias("contacts"),
            F.coalesce(F.bool_or("trust_system_flg"), F.lit(False)).alias("trusted"),
        )
        .drop("run")
    )


def reach_by_type(mart: DataFrame, as_of) -> DataFrame:
    """Per contact type of a mart: customers with such a contact, with one valid at ``as_of``, and with it as main phone."""
    valid = valid_at(as_of, "business_start_dt", "business_end_dt")
    customer = F.col("mdm_customer_rk")
    # Distinct customers first: repeated rows and several numbers of one type then cost no state.
    per_customer = mart.groupBy("phone_type_cd", customer).agg(
        F.bool_or(F.coalesce(valid, F.lit(False))).alias("valid"), F.bool_or("main_phone_flg").alias("main")
    )
    return per_customer.groupBy("phone_type_cd").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("valid").alias("reachable"), F.count_if("main").alias("main_customers")
    )


def main_phone(party: DataFrame, type_dict: DataFrame, contact: DataFrame, links: DataFrame, as_of,
               dialect: Dialect = NORMALIZED) -> DataFrame:
    """Each current individual's main phone (rank 1 without the duplicate key).

    One row per current-party row of the customer.
    """
    mapped = mapped_contacts(contact, links)
    with_dups = mapped.withColumn("cnt_dubl_phone", F.lit(None).cast("long"))
    win = first_ranked(with_dups, dialect, False, "_win")
    # mapped rows are already one per (customer, contact): link repeats are a copy count
    picked = mapped.join(win, ["mdm_customer_rk", "contact_id"], "left_semi")
    parties = party_copies(current_parties(party, type_dict, as_of))
    rows = picked.join(parties, F.col("mdm_customer_rk") == F.col("_party_rk"), "inner")
    rows = rows.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_party_rows").cast("int"))))
    return rows.select(
        F.col("mdm_customer_rk").cast("long").alias("mdm_customer_rk"),
        "contact_id",
        F.col("contact_desc").alias("phone_num"),
        F.col("contact_type_cd").alias("phone_type_cd"),
        F.col("effective_from_date").alias("business_start_dt"),
        F.col("effective_to_date").alias("business_end_dt"),
    )


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change feed between two mart builds.

    Rows present in one build and not the other (as multisets) are paired on the mart row
    without its flags: a pair is ``reflagged``, an unpaired row ``added`` or ``removed``.
    Each flag is given as ``<flag>_before`` and ``<flag>_after`` (NULL where absent).
    """
    ident = ["mdm_customer_rk", "phone_type_cd", "business_start_dt", "business_end_dt", "phone_num"]
    flags = [c for c in MART_COLS if c not in ident]
    b = before.select(*ident, *flags)
    a = after.select(*ident, *flags)
    added = a.exceptAll(b)
    removed = b.exceptAll(a)
    w = Window.partitionBy(*ident).orderBy(*flags)
    added = added.withColumn("_k", F.row_number().over(w)).alias("a")
    removed = removed.withColumn("_k", F.row_number().over(w)).alias("r")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ident + ["_k"]]
    paired = added.join(removed, cond, "full")
    in_a, in_r = F.col("a._k").isNotNull(), F.col("r._k").isNotNull()
    return paired.select(
        F.when(in_a & in_r, F.lit("reflagged")).when(in_a, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *[F.when(in_a, F.col(f"a.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in ident],
        *[F.col(f"r.{f}").alias(f"{f}_before") for f in flags],
        *[F.col(f"a.{f}").alias(f"{f}_after") for f in flags],
    )


def mart_changes_between_runs(flagged: DataFrame, parties_before: DataFrame, parties_after: DataFrame,
                              dialect: Dialect = NORMALIZED) -> DataFrame:
    """:func:`mart_changes` for two builds from the same inputs at two run dates, without building them.

    Flags are computed before the party join, so they do not depend on the run date; a
    mapped row appears ``copies * party_rows`` times (its rank-1 variant ``party_rows``
    times). Only customers whose current-party row count differs contribute, each variant
    with its count scaled by the difference: added when it grew, removed when it shrank.
    Nothing is ever reflagged between two run dates.
    """
    sides = parties_before.select("counterparty_rk", F.lit(True).alias("_b")).unionByName(
        parties_after.select("counterparty_rk", F.lit(False).alias("_b"))
    )
    diff = (
        sides.groupBy(F.col("counterparty_rk").alias("_party_rk"))
        .agg((F.count_if(~F.col("_b")) - F.count_if(F.col("_b"))).alias("_delta"))
        .where(F.col("_delta") != 0)
    )
    rows = flagged.join(diff, F.col("mdm_customer_rk") == F.col("_party_rk"), "inner")
    winner = F.coalesce(F.col("_win_dup"), F.lit(False)) | F.coalesce(F.col("_win_phone"), F.lit(False))
    variants = F.array(
        F.struct(winner.alias("first"), F.when(winner, 1).otherwise(0).alias("per_party")),
        F.struct(F.lit(False).alias("first"), (F.col(COPIES) - F.when(winner, 1).otherwise(0)).alias("per_party")),
    )
    exploded = rows.withColumn("_v", F.explode(variants)).where(F.col("_v.per_party") > 0)
    exploded = exploded.withColumn(
        "_i", F.explode(F.sequence(F.lit(1), (F.col("_v.per_party") * F.abs(F.col("_delta"))).cast("int")))
    )
    typ = F.col("contact_type_cd")
    first = F.col("_v.first")
    if dialect.trust_as_text:
        trust_out = F.when(F.col("trust_system_flg").isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    else:
        trust_out = F.col("trust_system_flg")
    flags = {
        "notification_flg": _like(typ, "NotificPhone", dialect.like_ignores_case),
        "atm_flg": _like(typ, "ATM%", dialect.like_ignores_case),
        "trust_system_flg": trust_out,
        "duplication_flg": F.col("cnt_dubl_phone").isNotNull(),
        "main_dup_flg": F.coalesce(F.col("_win_dup"), F.lit(False)) & first,
        "main_phone_flg": F.coalesce(F.col("_win_phone"), F.lit(False)) & first,
    }
    added = F.col("_delta") > 0
    return exploded.select(
        F.when(added, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.col("mdm_customer_rk").cast("long").alias("mdm_customer_rk"),
        typ.alias("phone_type_cd"),
        F.col("effective_from_date").alias("business_start_dt"),
        F.col("effective_to_date").alias("business_end_dt"),
        F.col("contact_desc").alias("phone_num"),
        *[F.when(~added, e).alias(f"{n}_before") for n, e in flags.items()],
        *[F.when(added, e).alias(f"{n}_after") for n, e in flags.items()],
    )
