-- The newest version of each installment: latest updated_at, then more overdue days, then status text
-- (remaining ties by the other columns in table order, greater first).
SELECT repay_id, app_id, installment_no, due_date, due_amount, paid_amount, paid_date, overdue_days, status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY repay_id ORDER BY updated_at DESC, overdue_days DESC NULLS LAST,
                                   status DESC NULLS LAST, app_id DESC NULLS LAST, installment_no DESC NULLS LAST,
                                   due_date DESC NULLS LAST, due_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
                                   paid_date DESC NULLS LAST) AS rn FROM repayments) t
WHERE rn = 1
