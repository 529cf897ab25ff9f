"""Phone-contact mart jobs over a tables folder.

Tables read: ``counterparty``, ``dict_counterparty_type_cd``,
``counterparty_x_uniq_counterparty`` and ``counterparty_contact``. The run date
(``as_of``) is an argument so every result is reproducible.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PHONE_TYPE_PRIORITY, SOURCE_PRIORITY, priority
from ..functions.temporal import valid_at
from ..operators import contacts as K, dimension
from ..operators import masterkeys as M
from ..operators.erasure import erase, erased_keys
from ..schemas import PHONE_MART, TABLES
from ..session import work_path
from ..sources import versioned
from ..sources.constraints import ConstraintViolation, constraint_violations, write_checked
from ..sources.ledger import TableSet
from ..sources.tables import load, read_current, reload_table

# Natural run date of the contact tables.
RUN_DATE = dt.date(2023, 5, 5)

_log_messages = logging.getLogger(__name__)


_INPUTS = ("counterparty", "dict_counterparty_type_cd", "counterparty_contact", "counterparty_x_uniq_counterparty")


def _inputs(spark: SparkSession, d: str):
    return tuple(load(spark, d, name) for name in _INPUTS)


def build_phone_mart(spark: SparkSession, d: str, as_of=RUN_DATE, dialect: K.Dialect = K.NORMALIZED) -> DataFrame:
    """The contact mart at ``as_of`` under ``dialect``, without writing it."""
    party, type_dict, contact, links = _inputs(spark, d)
    return K.phone_mart(party, type_dict, contact, links, as_of, dialect)


def replace_phone_mart(spark: SparkSession, d: str, out_dir: str, as_of=RUN_DATE,
                       dialect: K.Dialect = K.NORMALIZED, table_name: str | None = None) -> DataFrame:
    """Replace the mart table at ``out_dir`` with a fresh build and return it.

    The build is published as the table's next complete version (readers keep the old
    one until it is done), with rows sorted by customer and start date within each file.
    With ``table_name``, that name in the catalog then stands for the new version.
    """
    mart = build_phone_mart(spark, d, as_of, dialect).to(PHONE_MART)
    reload_table(mart.sortWithinPartitions("mdm_customer_rk", "business_start_dt"), out_dir, PHONE_MART)
    if table_name:
        versioned.name_latest(spark, table_name, out_dir)
    return read_current(spark, out_dir, PHONE_MART)


def phone_mart(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The contact mart (normalized dialect), written as the mart table."""
    out = out_dir or work_path(spark, "phone_mart", fresh=True)
    return replace_phone_mart(spark, d, out)


def phone_mart_postgres(spark: SparkSession, d: str) -> DataFrame:
    """The mart under the strict, case-sensitive reading (NULL start dates first)."""
    return build_phone_mart(spark, d, dialect=K.POSTGRES)


def phone_mart_sqlite(spark: SparkSession, d: str) -> DataFrame:
    """The mart where codes are case-sensitive and unlisted codes sort first."""
    return build_phone_mart(spark, d, dialect=K.SQLITE)


def phone_mart_periods(spark: SparkSession, d: str) -> DataFrame:
    """The periods in which each contact belongs to the mart: a backfill of every run date at once."""
    party, type_dict, contact, links = _inputs(spark, d)
    return K.mart_periods(party, type_dict, contact, links)


def customer_phone_book(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Every master customer's phone numbers, from all sources, with the periods they were valid.

    Contacts without a phone number or a usable period are written to ``<out>/rejected`` with the reason.
    """
    _, _, contact, links = _inputs(spark, d)
    out = out_dir or work_path(spark, "customer_phone_book", fresh=True)
    versioned.publish(K.phone_book_rejects(contact), f"{out}/rejected")
    return K.phone_book(contact, links)


def contact_reach_report(spark: SparkSession, d: str, out_dir: str | None = None, as_of=RUN_DATE,
                         table_name: str = "phone_contact_mart") -> DataFrame:
    """How current individual customers can be reached, by contact type.

    The mart is rebuilt and published under ``table_name``, and the report reads it by that name.
    """
    out = out_dir or work_path(spark, "contact_reach_report", fresh=True)
    replace_phone_mart(spark, d, out, as_of, table_name=table_name)
    return K.reach_by_type(spark.table(table_name), as_of)


def erase_customers(spark: SparkSession, d: str, requested: DataFrame, out_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Erase the requested customers from all customer tables and the mart; returns the remaining contacts.

    Erased are all keys that master links join to a requested one. The tables under ``out_dir`` are
    replaced by what remains of them (at first, of those in ``d``) and the mart is rebuilt from it. The
    four change together, when the run's entry in ``<out>/_ledger`` is complete. Versions
    that earlier runs wrote may still hold erased rows; the library deletes nothing that it did not
    write in the same run, so the log names their folders for removal. A second run removes nothing more.
    """
    tables = TableSet(spark, out_dir)
    party, type_dict, contact, links = (
        tables.read(name, TABLES[name], start) for name, start in zip(_INPUTS, _inputs(spark, d), strict=True)
    )
    keys = erased_keys(links, requested).checkpoint(eager=True)
    left = erase(party, links, contact, keys)
    new = {"counterparty": left.party, "counterparty_x_uniq_counterparty": left.links, "counterparty_contact": left.contact}
    versions = {name: versioned.publish(rows, f"{out_dir}/{name}", TABLES[name]) for name, rows in new.items()}
    party, links, contact = (versioned.read_version(spark, versions[name], TABLES[name]) for name in new)
    mart = K.phone_mart(party, type_dict, contact, links, as_of)
    versions["phone_mart"] = versioned.publish(mart, f"{out_dir}/phone_mart", PHONE_MART)
    tables.commit(versions)
    for path in tables.superseded(versions):
        _log_messages.warning("%s may hold erased customers and has to be deleted", path)
    return tables.read("counterparty_contact", TABLES["counterparty_contact"])


def phone_mart_changes(spark: SparkSession, d: str, before=RUN_DATE - dt.timedelta(days=1),
                       after=RUN_DATE) -> DataFrame:
    """Change feed of the mart between runs on ``before`` and ``after``.

    Duplicate counts and rankings do not depend on the run date, so they are computed
    once; only customers whose current-party rows changed contribute rows.
    """
    party, type_dict, contact, links = _inputs(spark, d)
    return K.mart_changes_between_runs(
        K.flagged_contacts(contact, links),
        K.current_parties(party, type_dict, before),
        K.current_parties(party, type_dict, after),
    )


def current_parties(spark: SparkSession, d: str, as_of=RUN_DATE) -> DataFrame:
    """Customer versions that are current individuals from the master source on the run date."""
    party, type_dict, _, _ = _inputs(spark, d)
    return K.current_parties(party, type_dict, as_of)


def customer_dimension(spark: SparkSession, d: str) -> DataFrame:
    """Every master-source customer's type by period: one type per day, though versions overlap."""
    return dimension.customer_dimension(load(spark, d, "counterparty"), load(spark, d, "dict_counterparty_type_cd"))


def resolve_master_keys(spark: SparkSession, d: str) -> DataFrame:
    """Each contact's master customer key, one row per master-source link (own key when unlinked)."""
    _, _, contact, links = _inputs(spark, d)
    mapped = K.mapped_contacts(contact, links)
    return K.expand_copies(mapped).select("contact_id", "counterparty_rk", "mdm_customer_rk")


def duplicate_phone_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per contact: same-number rows ending within its validity, and the duplicate flag.

    Counting runs over the mapped rows (a contact linked to several masters counts once
    per mapping), but the count depends only on the contact's number and interval, so it
    is joined straight back to the contacts, one row each.
    """
    _, _, contact, links = _inputs(spark, d)
    counts = K.count_ends_within(K.mapped_contacts(contact, links), weight=F.col(K.COPIES))
    keyed = contact.select("contact_id", "contact_desc", "effective_from_date", "effective_to_date")
    joined = keyed.join(counts, ["contact_desc", "effective_from_date", "effective_to_date"], "left")
    cnt = F.when(F.col("n") > 1, F.col("n")).cast("long")
    return joined.select("contact_id", cnt.alias("cnt_dubl_phone"), cnt.isNotNull().alias("duplication_flg"))


def rank_main_dup(spark: SparkSession, d: str) -> DataFrame:
    """Per master customer, row numbers of its contacts with non-duplicate numbers first."""
    _, _, contact, links = _inputs(spark, d)
    marked = K.with_duplicate_counts(K.mapped_contacts(contact, links))
    ranked = K.rank_contacts(marked, K.NORMALIZED, prefer_unique=True, name="main_dup_rn")
    return ranked.select("contact_id", "mdm_customer_rk", F.col("main_dup_rn").cast("int"))


def rank_main_phone(spark: SparkSession, d: str) -> DataFrame:
    """Per master customer, row numbers of its contacts by trust, quality, source, type and recency."""
    _, _, contact, links = _inputs(spark, d)
    mapped = K.mapped_contacts(contact, links).withColumn("cnt_dubl_phone", F.lit(None).cast("long"))
    ranked = K.rank_contacts(mapped, K.NORMALIZED, prefer_unique=False, name="main_phone_rn")
    return ranked.select("contact_id", "mdm_customer_rk", F.col("main_phone_rn").cast("int"))


def customer_main_phone(spark: SparkSession, d: str, as_of=RUN_DATE) -> DataFrame:
    """The main phone of every current individual customer, once per current customer version."""
    party, type_dict, contact, links = _inputs(spark, d)
    return K.main_phone(party, type_dict, contact, links, as_of)


def contact_priority_codes(spark: SparkSession, d: str) -> DataFrame:
    """Each contact's source and type priority ranks (NULL for codes the lists do not know)."""
    contact = load(spark, d, "counterparty_contact")
    return contact.select(
        "contact_id",
        priority("src_cd", SOURCE_PRIORITY).alias("src_priority"),
        priority("contact_type_cd", PHONE_TYPE_PRIORITY).alias("type_priority"),
    )


def contacts_valid_at(spark: SparkSession, d: str, as_of=RUN_DATE) -> DataFrame:
    """Contacts in force on the run date under closed validity intervals."""
    return load(spark, d, "counterparty_contact").where(valid_at(as_of))


def shared_phone_numbers(spark: SparkSession, d: str) -> DataFrame:
    """Numbers held by two or more master customers."""
    _, _, contact, links = _inputs(spark, d)
    mapped = K.mapped_contacts(contact, links).where(F.col("contact_desc").isNotNull())
    return (
        mapped.groupBy(F.col("contact_desc").alias("phone_num"))
        .agg(
            F.count_distinct("mdm_customer_rk").alias("customers"),
            F.count_distinct("contact_id").alias("contacts"),
        )
        .where(F.col("customers") >= 2)
    )


def master_key_resolution_transitive(spark: SparkSession, d: str) -> DataFrame:
    """Each linked customer's final master key through chains of master-source links."""
    return M.resolve_transitive(load(spark, d, "counterparty_x_uniq_counterparty"))


def master_key_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Customers linked to more than one master-source row, with how many distinct masters."""
    return M.master_key_conflicts(load(spark, d, "counterparty_x_uniq_counterparty"))


def party_version_conflicts(spark: SparkSession, d: str, as_of=RUN_DATE) -> DataFrame:
    """Customers with more than one version in force on the run date."""
    return M.party_version_conflicts(load(spark, d, "counterparty"), as_of)


def unlisted_contact_codes(spark: SparkSession, d: str) -> DataFrame:
    """Source and type codes the priority lists do not know, as stored, with counts."""
    contact = load(spark, d, "counterparty_contact")
    src_unlisted = priority("src_cd", SOURCE_PRIORITY).isNull()
    type_unlisted = priority("contact_type_cd", PHONE_TYPE_PRIORITY).isNull()
    pairs = contact.select(
        F.explode(
            F.array(
                F.struct(F.lit("src_cd").alias("column_name"), F.col("src_cd").alias("code"), src_unlisted.alias("u")),
                F.struct(
                    F.lit("contact_type_cd").alias("column_name"), F.col("contact_type_cd").alias("code"),
                    type_unlisted.alias("u"),
                ),
            )
        ).alias("p")
    ).where(F.col("p.u"))
    return pairs.groupBy("p.column_name", "p.code").agg(F.count(F.lit(1)).alias("contacts"))


def contact_key_check(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Violations of a declared not-null primary key on the phone number.

    The contacts are then offered to a checked sink at ``<out>/counterparty_contact``,
    which refuses the write while any count is non-zero.
    """
    contact = load(spark, d, "counterparty_contact")
    checks = constraint_violations(
        contact, not_null=["contact_desc"], key=["contact_desc"], key_name="contact_desc_unique",
        key_skip_nulls=["contact_desc"],
    ).checkpoint(eager=True)
    out = out_dir or work_path(spark, "contact_key_check", fresh=True)
    try:
        write_checked(contact, checks, f"{out}/counterparty_contact")
    except ConstraintViolation:
        pass
    return checks
