-- uses: logged_events
SELECT * FROM logged_events
