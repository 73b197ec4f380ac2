-- Each account's last term as a number, where it is one.
SELECT student_number, CASE WHEN regexp_full_match(last_term, '\d{1,9}') THEN last_term::INT END AS watermark
FROM student_accounts
