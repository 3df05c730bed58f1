-- The notices with a valid period, with their values as stored.
SELECT * FROM ({{parsed_notices}}) WHERE stay_days >= 0
