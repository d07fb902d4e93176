-- uses: typed_deals, clean_deals, clean_contacts
-- Cleaned deals with no contact or a contact that is not among the cleaned contacts.
SELECT row_seq, deal_id, contact_name, 'missing_contact' AS reason FROM clean_deals WHERE contact_name IS NULL
UNION ALL
SELECT row_seq, deal_id, contact_name, 'unknown_contact' FROM clean_deals AS d
WHERE contact_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_contacts AS c WHERE c.contact_id = d.contact_name)
