-- The shares of two percent or more.
SELECT * FROM (${reaction_shares}) AS shares WHERE shares.percent >= 0.02
