-- The annual table of all loads.
SELECT * FROM annual_final
