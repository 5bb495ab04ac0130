-- uses: backfill_signal_history
SELECT * FROM backfill_signal_history QUALIFY date = max(date) OVER ()
