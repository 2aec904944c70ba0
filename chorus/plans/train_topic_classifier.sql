-- uses: corpus_model
SELECT label, CAST(NULL AS VARCHAR) AS term, prior AS log_weight FROM priors
UNION ALL
SELECT label, term, loglik FROM loglik
