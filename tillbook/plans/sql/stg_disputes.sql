SELECT dispute_id, transaction_id, reason, status, amount_cents, opened_at, resolved_at FROM current_disputes
