-- The archive without redeliveries.
SELECT DISTINCT * FROM headline_archive
