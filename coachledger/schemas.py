"""Explicit schemas of the twelve source tables.

Timestamps are ``timestamp_ntz`` holding UTC instants. Reading with these
schemas (never inferring) keeps every run's types stable whatever the file
metadata says.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L, _S, _B, _T = LongType(), StringType(), BooleanType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "organization": _schema(("OrgId", _L), ("OrgName", _S), ("orgStatus", _S)),
    "program": _schema(
        ("id", _L),
        ("orgId", _L),
        ("leagueId", _L),
        ("leagueName", _S),
        ("name", _S),
        ("urlFriendlyName", _S),
        ("defaultOnBoardingCoachStatusNumber", _L),
        ("includeRegistrationModule", _B),
        ("automatedRegistrationReminders", _B),
        ("includeBGCModule", _B),
        ("automatedBackgroundCheckReminders", _B),
        ("includeTrainingModule", _B),
        ("automatedTrainingReminders", _B),
    ),
    "program_subscription": _schema(
        ("programId", _L), ("levelOfServiceId", _L), ("levelOfServiceName", _S), ("isActive", _B)
    ),
    "season": _schema(
        ("SeasonId", _L),
        ("programId", _L),
        ("SeasonShortName", _S),
        ("ActivationDate", _T),
        ("DefaultStartDate", _T),
        ("DefaultEndDate", _T),
    ),
    "division": _schema(("DivisionId", _L), ("SeasonId", _L), ("divisionName", _S)),
    "person": _schema(
        ("PersonId", _L),
        ("FirstName", _S),
        ("LastName", _S),
        ("LoginUserName", _S),
        ("LoginVerifiedFlag", _B),
        ("lastLoginDate", _T),
    ),
    "org_member": _schema(("OrgMemberId", _L), ("PersonId", _L), ("OrgId", _L)),
    "person_object_role": _schema(
        ("PersonObjectRoleId", _L),
        ("PersonId", _L),
        ("memberId", _L),
        ("RoleId", _S),
        ("MappedObjectId", _L),
        ("DeletedFlag", _B),
        ("DateCreated", _T),
    ),
    "contact_method": _schema(
        ("ContactMethodId", _L),
        ("PersonId", _L),
        ("ContactTypeId", _S),
        ("ContactValue", _S),
        ("ActiveFlag", _B),
    ),
    "email_log": _schema(("EmailLogId", _L), ("toEmail", _S), ("emailType", _S), ("dateCreated", _T)),
    "registration": _schema(
        ("id", _L),
        ("memberId", _L),
        ("seasonId", _L),
        ("programId", _L),
        ("createdDate", _T),
        ("lastModifiedDate", _T),
        ("active", _B),
        ("registrationStatus", _S),
        ("submittedDate", _T),
        ("acknowledgementAccepted", _B),
        ("signedFirstName", _S),
        ("signedLastName", _S),
        ("hardCopyProvided", _B),
        ("bgcActive", _B),
        ("bgcStatus", _S),
        ("bgcSubmittedDate", _T),
        ("backgroundCheckAckAccepted", _B),
        ("backgroundCheckAckFirstName", _S),
        ("backgroundCheckAckLastName", _S),
        ("coachYouthOrgBefore", _B),
        ("migrationStatus", _S),
        ("originallySubmittedRegistrationId", _L),
        ("originallySubmittedBgcFormId", _L),
        ("orgStandardBgcProgramRevisionVersion", _L),
        ("orgStandardProgramRevisionVersion", _L),
    ),
    "coach_class": _schema(
        ("SeasonAssignId", _L),
        ("seasonId", _L),
        ("memberId", _L),
        ("CourseId", _L),
        ("OverallStatusId", _S),
        ("OverallDateCompleted", _T),
    ),
}

# Key column of each table; a NULL key makes a row unusable. Tables without a
# single key column (subscriptions, course rows) are absent.
KEY_COLUMNS: dict[str, str] = {
    "organization": "OrgId",
    "program": "id",
    "season": "SeasonId",
    "division": "DivisionId",
    "person": "PersonId",
    "org_member": "OrgMemberId",
    "person_object_role": "PersonObjectRoleId",
    "contact_method": "ContactMethodId",
    "email_log": "EmailLogId",
    "registration": "id",
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
