"""Reports against rows worked out by hand, with other letter case, NULLs, repeats and users in two waves.

All users, addresses and identifiers here are made up for the test.
"""

from decimal import Decimal

from helpers import frame
from waveplan.plans import delegation, directory, permissions, reports, waves


def wave(n):
    return Decimal(n).quantize(Decimal("0.01"))


def members(spark, *rows):
    return frame(spark, "wave_members", [{"Wave": wave(w), "ObjectGUID": g} for w, g in rows])


def delegates(spark, *rows):
    return frame(spark, "grants", [{"PermissionIdentity": i, "PermissionType": right, "TargetObjectGUID": t, "TrusteeObjectGUID": r}
                                   for i, (right, t, r) in enumerate(rows)])


def listed(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cloud_match_report(spark):
    guid, anchor = "00112233-4455-6677-8899-aabbccddee{:02x}", "MyIRAFVEd2aImaq7zN3u{}"
    accounts = frame(spark, "directory_users", [
        {"ObjectGUID": guid.format(0xff), "sAMAccountType": 805306368, "userPrincipalName": " Ann@x "},
        {"ObjectGUID": guid.format(0x00), "sAMAccountType": 805306368, "userPrincipalName": "bob@x"},
        {"ObjectGUID": guid.format(0x01), "sAMAccountType": 805306369}])
    cloud = frame(spark, "cloud_users", [
        {"ObjectId": "1", "ImmutableId": anchor.format("/w=="), "UserPrincipalName": "ANN@x"},
        {"ObjectId": "2", "ImmutableId": anchor.format("/w==").lower(), "UserPrincipalName": "ann@x"},
        {"ObjectId": "3", "ImmutableId": None}])
    assert listed(directory.cloud_match_report_from(accounts, cloud)) == [
        (guid.format(0x00), anchor.format("AA=="), 0, 0, "missing", None),
        (guid.format(0xff), anchor.format("/w=="), 1, 0, "matched", True)]


def test_wave_summary(spark):
    users = frame(spark, "user_master", [
        {"ObjectGUID": "a", "msExchMailboxGUID": "M1", "enabled": True}, {"ObjectGUID": "b", "msExchMailboxGUID": "m2"},
        {"ObjectGUID": "c", "enabled": False}])
    recipients = frame(spark, "recipients", [
        {"Guid": "A ", "SourceOrganization": "emd", "RecipientType": "UserMailbox", "RecipientTypeDetails": "UserMailbox", "PrimarySmtpAddress": "a@x"},
        {"Guid": "b", "SourceOrganization": "EMD", "RecipientType": "UserMailbox", "RecipientTypeDetails": "SharedMailbox", "PrimarySmtpAddress": "b@x"},
        {"Guid": "x", "SourceOrganization": "OL", "RecipientType": "MailUser", "RecipientTypeDetails": "MailUser", "PrimarySmtpAddress": "A@X"}])
    stats = spark.createDataFrame([("m1", 10, 1), ("M1 ", 5, None), ("m2", None, 7)],
                                  "MailboxGuid string, TotalItemSizeInBytes bigint, ItemCount bigint")
    plan = members(spark, (1, "A"), (1, "a "), (2, "a"), (2, "b"), (3, "gone"))
    assert listed(waves.wave_summary_from(plan, users, recipients, stats)) == [
        (wave(1), 1, 1, 15, 1, 0, 0), (wave(2), 2, 2, 15, 8, 1, 1), (None, 1, 0, 0, 0, 1, 0)]


def test_wave_boundary_counts(spark):
    users = frame(spark, "user_master", [{"ObjectGUID": g} for g in "abcd"])
    grants = delegates(spark, ("FullAccess", "A", "b"), ("fullaccess", "a", "B "), ("SendOnBehalf", "a", "c"), ("FullAccess", "d", "a"),
                       ("FullAccess", "a", "a"), ("SendAs", "a", "d"), ("FullAccess", "a", None), ("FullAccess", "a", "stranger"))
    plan = members(spark, (1, "a"), (1, "b"), (2, "B"), (3, "gone"))
    assert listed(delegation.wave_boundary_counts_from(grants, users, plan)) == [
        (wave(1), 2, 3, 2, 2), (wave(2), 1, 0, 2, 1), (wave(3), 0, 0, 0, 0)]


def test_orphan_grants(spark):
    known = frame(spark, "directory_users", [{"ObjectGUID": "a", "sAMAccountType": 805306368}, {"ObjectGUID": "pc", "sAMAccountType": 805306369}])
    recipients = frame(spark, "recipients", [{"Guid": "B"}])
    grants = delegates(spark, ("FullAccess", "A ", "b"), ("FullAccess", "a", None), ("SendAs", "pc", None), ("SendAs", "pc", None),
                       ("SendAs", "b", "Gone"), ("None", "gone", "pc"))
    rows = permissions.orphan_grants_from(grants, known, recipients)
    assert listed(rows.select("PermissionIdentity", "TargetObjectGUID", "TrusteeObjectGUID", "missing")) == [
        (2, "pc", None, "target"), (3, "pc", None, "target"), (4, "b", "Gone", "trustee"), (5, "gone", "pc", "both")]


def test_wave_outsiders_joins_spellings(spark):
    """A recipient exported twice, once in capitals, is one row with twice the count."""
    users = frame(spark, "user_master", [{"ObjectGUID": "a", "userPrincipalName": "a@x"}, {"ObjectGUID": "m"}])
    recipients = frame(spark, "recipients", [
        {"Guid": "a", "SourceOrganization": "EMD", "RecipientType": "UserMailbox", "RecipientTypeDetails": "UserMailbox", "PrimarySmtpAddress": address}
        for address in ("a@x", "A@X ")])
    grants = delegates(spark, ("FullAccess", "a", "m"), ("SendOnBehalf", "A", "M"), ("FullAccess", "m", "a"))
    rows = reports.wave_outsiders_from(recipients, users, members(spark, (4, "m")), grants)
    assert listed(rows.select("PrimarySMTPAddress", "ConnectionType", "ConnectionCount")) == [("A@X ", "Target", 4), ("A@X ", "Trustee", 2)]


def test_waves_spread_along_chains_of_any_length(spark):
    chain = [f"u{i:03}" for i in range(30)]
    users = frame(spark, "user_master", [{"ObjectGUID": g} for g in chain])
    grants = delegates(spark, *(("FullAccess", a, b) for a, b in zip(chain, chain[1:])))
    rows = delegation.propagate_waves_from(grants, users, members(spark, (5, "u000")))
    assert listed(rows) == [(g, wave(5), i) for i, g in enumerate(chain) if i]


def test_grant_chains_of_any_length(spark):
    grants = frame(spark, "grants", [{"PermissionIdentity": i, "ParentPermissionIdentity": i + 1} for i in range(1000)]
                   + [{"PermissionIdentity": i, "ParentPermissionIdentity": 2000 + (i + 1) % 3} for i in (2000, 2001, 2002)])
    found = {r["permission_id"]: (r["root_id"], r["depth"]) for r in permissions.grant_hierarchy_roots_from(grants).collect()}
    assert all(found[i] == (1000, 1000 - i) for i in range(1000))


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    def drawn():
        return listed(permissions.sample_grants_for_review(spark, sf001, 0.05, seed=3))

    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert drawn() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
