-- Latest state of every user account: the newest row by whenChanged, ties to the greatest sAMAccountName.
SELECT ObjectGUID, sAMAccountName, userPrincipalName, displayName, department, enabled, LastLogonDate, whenChanged
FROM (
  SELECT lower(ObjectGUID) AS ObjectGUID, sAMAccountName, userPrincipalName, displayName, department, enabled,
         LastLogonDate, whenChanged,
         row_number() OVER (PARTITION BY lower(ObjectGUID)
                            ORDER BY whenChanged DESC NULLS LAST, sAMAccountName DESC NULLS LAST,
                                     userPrincipalName DESC NULLS LAST, displayName DESC NULLS LAST,
                                     department DESC NULLS LAST, enabled DESC NULLS LAST,
                                     LastLogonDate DESC NULLS LAST) AS rn
  FROM directory_users WHERE sAMAccountType = 805306368
) WHERE rn = 1
