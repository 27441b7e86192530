SELECT sum(if(decision_status = 'AP', 1, 0))::BIGINT AS n
FROM decision
