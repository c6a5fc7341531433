-- User accounts that forward mail through the directory or their mailbox.
WITH f AS (
  SELECT lower(trim(Guid)) AS k, min(ForwardingSmtpAddress) AS fwd FROM mailboxes
  WHERE trim(ForwardingSmtpAddress) <> '' GROUP BY 1
)
SELECT d.ObjectGUID, d.altRecipient, d.forwardingAddress, f.fwd AS forwarding_smtp,
       coalesce(lower(trim(d.deliverandRedirect)) = 'true', false) AS deliver_and_redirect
FROM directory_users d LEFT JOIN f ON f.k = lower(trim(d.ObjectGUID))
WHERE d.sAMAccountType = 805306368
  AND (trim(d.altRecipient) <> '' OR trim(d.forwardingAddress) <> '' OR f.fwd IS NOT NULL)
