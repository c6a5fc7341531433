"""A six-user example: every report's expected rows, worked out by hand.

All users, addresses, GUIDs and security identifiers here are made up for the test.
"""

from decimal import Decimal

import pytest

from helpers import frame
from waveplan.plans.reports import candidate_list_from, top_targets_from, top_trustees_from, wave_outsiders_from

USERS = {  # name: (upn, enabled, wave)
    "a": ("a@x", True, Decimal("4.00")),
    "b": ("b@x", True, Decimal("4.00")),
    "c": ("c@x", True, Decimal("2.00")),
    "d": ("d@x", None, None),
    "e": ("e@x", False, None),
    "f": (None, True, Decimal("2.00")),
}


def guid(name):
    return f"0000000{ord(name) - 96}-0000-0000-0000-000000000000"


GRANTS = [("FullAccess", t, r) for t, r in [("a", "b"), ("a", "c"), ("a", "d"), ("a", "f"), ("a", None),
                                             ("d", "e"), ("e", "e")]]
GRANTS += [("SendOnBehalf", "a", "c"), ("SendOnBehalf", "d", "b"), ("SendAs", "c", "a")]


def recipient_type(name):
    return ("MailUser", "RemoteUserMailbox") if name == "f" else ("UserMailbox", "UserMailbox")


@pytest.fixture(scope="module")
def tables(spark):
    users = frame(spark, "user_master", [
        {"ID": i + 1, "ObjectGUID": guid(n), "SourceOrganization": "corp", "userPrincipalName": upn,
         "enabled": en, "DistinguishedName": f"CN={n},DC=x", "msExchMailboxGUID": f"m-{n}"}
        for i, (n, (upn, en, _)) in enumerate(USERS.items())])
    recipients = frame(spark, "recipients", [
        {"Guid": guid(n), "SourceOrganization": "EMD", "PrimarySmtpAddress": f"{n}@x",
         "RecipientType": recipient_type(n)[0], "RecipientTypeDetails": recipient_type(n)[1]}
        for n in USERS])
    waves = frame(spark, "wave_members", [{"Wave": w, "ObjectGUID": guid(n)}
                                          for n, (_, _, w) in USERS.items() if w is not None])

    def end(prefix, n):
        if n is None:
            return {f"{prefix}Identity": "S-1-5-21-1"} if prefix == "Trustee" else {}
        rt, rtd = recipient_type(n)
        return {f"{prefix}DistinguishedName": f"CN={n},DC=x", f"{prefix}ObjectGUID": guid(n),
                f"{prefix}PrimarySMTPAddress": f"{n}@x", f"{prefix}RecipientType": rt,
                f"{prefix}RecipientTypeDetails": rtd}

    grants = frame(spark, "grants", [
        {"PermissionIdentity": i, "AssignmentType": "Direct", "PermissionType": p,
         "SourceExchangeOrganization": "EMD", "TrusteeIdentity": r or "S-1-5-21-1", **end("Target", t),
         **end("Trustee", r)}
        for i, (p, t, r) in enumerate(GRANTS)])
    stats = spark.createDataFrame([], "MailboxGuid string, ItemCount bigint, TotalItemSizeInGB decimal(6,2), "
                                      "DeletedItemCount bigint, TotalDeletedItemSizeInGB decimal(6,2)")
    return users, recipients, waves, grants, stats


def test_candidate_list_peer_lists(tables):
    users, recipients, waves, grants, stats = tables
    out = candidate_list_from(recipients, users, stats, waves, grants).collect()
    got = {r["userPrincipalName"][0]: (r["TrusteeAndWave"], r["TrusteeCount"], r["TargetAndWave"],
                                       r["TargetCount"]) for r in out}
    assert got == {
        "a": (" c@x 2.00| d@x ", 2, None, 0),
        "b": (None, 0, " d@x ", 1),
        "c": (None, 0, " a@x 4.00", 1),
        "d": (" e@x ", 1, None, 0),
        "e": (" e@x ", 1, " d@x | e@x ", 2),
    }
    # Unassigned users sort first.
    assert [r["Wave"] for r in out][:2] == [None, None]


def test_wave_outsiders_wave_four(tables):
    users, recipients, waves, grants, _ = tables
    out = wave_outsiders_from(recipients, users, waves, grants, "4.00").collect()
    got = sorted((r["userPrincipalName"][0], r["ConnectionType"], r["ConnectionCount"]) for r in out)
    assert got == [("c", "Trustee", 2), ("d", "Target", 1), ("d", "Trustee", 1)]


def test_top_targets_and_trustees(tables):
    users, _, _, grants, _ = tables
    targets = {r["TargetPrimarySMTPAddress"][0]: r["TrusteeCount"]
               for r in top_targets_from(grants, users, min_count=1).collect()}
    trustees = {r["TrusteePrimarySMTPAddress"][0]: r["TargetCount"]
                for r in top_trustees_from(grants, users, min_count=1).collect()}
    assert targets == {"a": 4, "e": 1}
    assert trustees == {"b": 2, "c": 2, "e": 2}


def test_top_targets_threshold_nine_out_ten_in(spark):
    users = frame(spark, "user_master", [{"ID": 1, "ObjectGUID": "t1", "SourceOrganization": "c", "enabled": True},
                                         {"ID": 2, "ObjectGUID": "t2", "SourceOrganization": "c", "enabled": True}])
    base = {"AssignmentType": "Direct", "PermissionType": "FullAccess", "SourceExchangeOrganization": "EMD",
            "TargetRecipientType": "UserMailbox", "TargetRecipientTypeDetails": "UserMailbox",
            "TrusteeDistinguishedName": "CN=p", "TrusteeRecipientType": "UserMailbox",
            "TrusteeRecipientTypeDetails": "UserMailbox", "TrusteeObjectGUID": "p", "TrusteeIdentity": "p"}
    rows = [{**base, "PermissionIdentity": i, "TargetObjectGUID": "t1", "TargetDistinguishedName": "CN=t1"}
            for i in range(9)]
    rows += [{**base, "PermissionIdentity": i, "TargetObjectGUID": "T2 ", "TargetDistinguishedName": "CN=t2"}
             for i in range(10)]
    out = top_targets_from(frame(spark, "grants", rows), users).collect()
    assert [(r["TargetObjectGUID"], r["TrusteeCount"]) for r in out] == [("T2 ", 10)]
