import pytest
from oracle import assert_same, duck, rows_of_spark

from keelson.plans import reads
from keelson.sources.tables import read_table

CASES = [
    (reads.devices_per_account, reads.DEVICES_PER_ACCOUNT_SQL),
    (reads.device_count_report, reads.DEVICE_COUNT_REPORT_SQL),
    (reads.account_devices_view, reads.ACCOUNT_DEVICES_VIEW_SQL),
    (reads.cross_store_device_view, reads.CROSS_STORE_DEVICE_VIEW_SQL),
    (reads.device_count_by_type, reads.DEVICE_COUNT_BY_TYPE_SQL),
    (reads.device_count_for_email, reads.DEVICE_COUNT_FOR_EMAIL_SQL),
    (reads.distinct_request_emails, reads.DISTINCT_REQUEST_EMAILS_SQL),
    (reads.devices_by_type_power, reads.DEVICES_BY_TYPE_POWER_SQL),
    (reads.named_device_messages, reads.NAMED_DEVICE_MESSAGES_SQL),
    (reads.device_is_named, reads.DEVICE_IS_NAMED_SQL),
    (reads.accounts_with_devices, reads.ACCOUNTS_WITH_DEVICES_SQL),
    (reads.request_emails_without_account, reads.REQUEST_EMAILS_WITHOUT_ACCOUNT_SQL),
    (reads.email_lookup, reads.EMAIL_LOOKUP_SQL),
    (reads.member_favourite_devices, reads.MEMBER_FAVOURITE_DEVICES_SQL),
    (reads.account_member_view, reads.ACCOUNT_MEMBER_VIEW_SQL),
    (reads.group_device_view, reads.GROUP_DEVICE_VIEW_SQL),
    (reads.accounts_over_quota, reads.ACCOUNTS_OVER_QUOTA_SQL),
    (reads.shard_type_mix, reads.SHARD_TYPE_MIX_SQL),
    (reads.checked_device_counts, reads.CHECKED_DEVICE_COUNTS_SQL),
    (reads.accounts_over_member_limit, reads.ACCOUNTS_OVER_MEMBER_LIMIT_SQL),
    (reads.group_priority_report, reads.GROUP_PRIORITY_REPORT_SQL),
    (reads.member_access_audit, reads.MEMBER_ACCESS_AUDIT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_read_job_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_report_positions_are_consecutive(spark, sf01):
    rows = reads.device_count_report(spark, sf01).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.device_count, r.account_id) for r in rows]
    assert keys == sorted(keys)


def test_long_group_lists_are_numbered_in_chunks(spark, odd_dir):
    assert_same(reads.group_priority_report(spark, odd_dir, chunked=True), duck(odd_dir), reads.GROUP_PRIORITY_REPORT_SQL)


def test_favourites_out_of_reach_are_listed(spark, odd_dir, tmp_path):
    counts = reads.member_access_audit(spark, odd_dir, str(tmp_path)).where("unreachable_count > 0")
    listed = read_table(spark, str(tmp_path), "favourite_access").where("not reached").groupBy("member_id").count()
    assert rows_of_spark(counts.select("member_id", "unreachable_count")) == rows_of_spark(listed) != []
