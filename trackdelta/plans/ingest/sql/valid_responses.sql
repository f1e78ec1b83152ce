-- uses: payloads
SELECT capture_id, seq, kind, request_key FROM payloads WHERE verdict = 'valid'
