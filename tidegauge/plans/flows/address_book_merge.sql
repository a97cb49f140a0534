SELECT chain, bridge, bridge_address, notes, false AS inserted
FROM address_book
UNION ALL
SELECT lower(a.chain), lower(a.bridge), lower(a.bridge_address), a.notes, true
FROM book_additions a
WHERE NOT EXISTS (
    FROM address_book b
    WHERE b.chain = lower(a.chain) AND b.bridge = lower(a.bridge) AND b.bridge_address = lower(a.bridge_address)
)
