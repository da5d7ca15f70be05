"""Builders for synthetic HTML pages that mimic the map site's layouts."""

from html import escape

DECOY_HTML = (
    '<script>var row = \'<div><div><a class="hfpxzc" href="#"></a></div></div><div data-review-id=0>\';</script>'
    '<!-- <div class="jftiEf"><button data-item-id="address" aria-label="Address: none"></button></div> -->'
)


def render_document(*parts: str) -> str:
    return f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body>{DECOY_HTML}{''.join(parts)}<br></body></html>"


def render_card(
    url: str,
    name: str = "Centre",
    address: str = "1 Rue Atlas",
    rating="4.2",
    review_count="(37)",
) -> str:
    return (
        f'<div><div><a class="hfpxzc" href="{escape(url)}"></a></div>'
        f'<div class="fontHeadlineSmall qBF1Pd">{escape(name)}</div>'
        f'<div class=W4Efsd><span class="MW4etd">{rating}</span><span class="UY7F9">{review_count}</span></div>'
        f"<div class=W4Efsd>Bank&nbsp;&middot; <b>{escape(address)}</b> · Open</div></div>"
    )


def nested_review(name: str, stars: int, text: str, age: str) -> str:
    """Render a review with three matching containers: the outer div, an inner div and an empty button."""
    return (
        f'<div class="jftiEf fontBodyMedium" data-review-id="r"><div jscontroller="fIQYlf">'
        f'<div class="d4r55">{escape(name)}</div><span role="img" aria-label="{stars} stars"></span>'
        f'<span class="rsqaWe">{escape(age)}</span><div class="MyEned"><span class="wiI7pd">{escape(text)}</span></div>'
        f'<button data-review-id="r" aria-label="Like"><img src="like.png"></button></div></div>'
    )


def icon_review(name: str, stars: int, text: str, age: str) -> str:
    icons = '<i class="hCCjke vzX5Ic"></i>' * stars + '<i class="hCCjke"></i>' * (
        5 - stars
    )
    return (
        f'<DIV CLASS=jftiEf><button class="WEBjve"> {escape(name)}\n</button>{icons}'
        f'<div class="DU9Pgb"><span>{escape(age)}</span></div>'
        f'<div class="Jtu6Td"><span>{escape(text)}</span></div></DIV>'
    )


def plain_review(name: str, stars: int, text: str, age: str) -> str:
    return (
        f'<section data-review-id=r><button aria-label="Profile">{escape(name)}</button>'
        f'<span role="img" aria-label="{stars}&nbsp;star"></span><div><div><div><span>{escape(text)}</span></div></div>'
        f'</div><time class="rsqaWe">{escape(age)}</time></section>'
    )


REVIEW_LAYOUTS = (nested_review, icon_review, plain_review)


def render_place(address: str, phone: str = "+999 0000-000001") -> str:
    return (
        f'<button data-item-id="address" aria-label="Address: {escape(address)} "></button>'
        f'<button data-item-id="phone" aria-label="Phone: {escape(phone)} "></button>'
    )
