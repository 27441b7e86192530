SELECT *, credit_limit + offer_amount AS should_up_to
FROM base
