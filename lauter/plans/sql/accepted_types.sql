-- The categories that the directory accepts.
SELECT unnest(['micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', 'contract',
               'proprietor', 'closed', 'taproom', 'cidery', 'beergarden', 'location']) AS category
