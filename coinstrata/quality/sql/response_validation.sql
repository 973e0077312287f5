-- uses: checked_responses
SELECT response_id, verdict, record_count, bad_field FROM checked_responses
