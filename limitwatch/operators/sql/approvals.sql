FROM decision
WHERE decision_status = 'AP'
